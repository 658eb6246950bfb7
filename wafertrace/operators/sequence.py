"""Work over one global order of runs, spread over many tasks.

Filling, rolling features and numbering all follow a single order with no
grouping key: time ascending, ties by the run key.  A plain un-partitioned window
would pull every row into one task.  Instead:

1. :func:`range_buckets` range-partitions the rows on the order columns.  Spark's
   range partitioner samples the full composite key, so a timestamp shared by a
   third of all runs is still split across many buckets by run key.  Each
   bucket is a contiguous slice of the global order, and a reliable checkpoint
   freezes its number.
2. :func:`bucket_summary` aggregates one row per bucket (counts, first and last
   valid reading per sensor, ...).  Its size is the bucket count, which the
   caller bounds, and only this summary goes through un-partitioned windows.
3. Row-level windows run inside each bucket, and the summary supplies what lies
   beyond a bucket's edges (carry-in from the left, carry-in from the right).

Interpolation reads later values, so filled readings suit analysis of past runs;
using them as features for a forecast would leak the future.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wafertrace.functions.columns import micros
from wafertrace.session import cut_lineage

BUCKET = "_bucket"
TU = "_tu"
# Rows per bucket: large enough that per-bucket tasks are efficient, small enough
# that one bucket's window sort fits comfortably in an executor.
DEFAULT_ROWS_PER_BUCKET = 1_000_000
# Upper bound on buckets, which bounds every per-bucket summary that is broadcast.
MAX_BUCKETS = 20_000


def bucket_count(rows: int, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, least: int = 1) -> int:
    """Buckets for this many rows; ``least`` is normally the number of tasks that can run at once."""
    return int(min(MAX_BUCKETS, max(least, -(-rows // max(1, rows_per_bucket)))))


def range_buckets(
    df: DataFrame,
    order_cols: Sequence[str],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    num_buckets: int | None = None,
) -> DataFrame:
    """Split ``df`` into contiguous, balanced slices of the ``order_cols`` order.

    Adds ``_bucket`` (0-based slice number, in order).  ``order_cols`` must be a
    total order (unique per row).  The result is checkpointed, with one partition per
    bucket.
    """
    n = num_buckets
    if n is None:
        n = bucket_count(df.count(), rows_per_bucket, df.sparkSession.sparkContext.defaultParallelism)
    return cut_lineage(df.repartitionByRange(n, *order_cols).withColumn(BUCKET, F.spark_partition_id()))


def time_buckets(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    num_buckets: int | None = None,
) -> DataFrame:
    """:func:`range_buckets` on (time, keys), adding ``_tu``: the time in microseconds."""
    return range_buckets(df.withColumn(TU, micros(time_col)), [TU, *keys], rows_per_bucket, num_buckets)


def bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Rows per bucket (``cnt``) and rows in all earlier buckets (``offset``).

    One row per bucket; the window over it runs in a single task, which the
    bucket cap keeps small.
    """
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    counts = bucketed.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(BUCKET, "cnt", F.coalesce(F.sum("cnt").over(before), F.lit(0)).cast("long").alias("offset"))


def _valid_struct(sensor: str, keys: Sequence[str]) -> Column:
    """(time, keys..., value) of a row whose reading is present, else null.

    Structs compare field by field, so max/min of these give the last/first valid
    row in the global order.
    """
    fields = [F.col(TU).alias("t"), *[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], F.col(sensor).alias("v")]
    return F.when(F.col(sensor).isNotNull(), F.struct(*fields))


def _order_struct(keys: Sequence[str]) -> Column:
    return F.struct(F.col(TU).alias("t"), *[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)])


def _order_of(s: Column, keys: Sequence[str]) -> Column:
    return F.struct(s["t"].alias("t"), *[s[f"k{i}"].alias(f"k{i}") for i in range(len(keys))])


def bucket_summary(bucketed: DataFrame, keys: Sequence[str], sensors: Sequence[str]) -> DataFrame:
    """One row per bucket with what rows in a bucket need to know about the others.

    Columns: bucket, cnt, offset (rows in earlier buckets), t_first, t_last, and
    per sensor s: ``prev_s`` (last valid row before the bucket), ``next_s`` (first
    valid row after it), ``g_s`` (first valid row overall), and ``btf_s`` /
    ``btl_s``, the last valid row anywhere at the bucket's first / last time
    (a busy timestamp may span several buckets).
    """
    tu = F.col(TU)
    # One row per bucket; materialised once because every later step reads it.
    per_bucket = cut_lineage(
        bucketed.groupBy(BUCKET).agg(
            F.count(F.lit(1)).alias("cnt"),
            F.min(tu).alias("t_first"),
            F.max(tu).alias("t_last"),
            *[F.min(_valid_struct(s, keys)).alias(f"fv_{s}") for s in sensors],
            *[F.max(_valid_struct(s, keys)).alias(f"lv_{s}") for s in sensors],
        )
    )
    # Last valid row at each bucket's first time: rows at that time only.  The
    # broadcast side has one row per bucket, which the bucket cap bounds.
    firsts = per_bucket.select(BUCKET, "t_first")
    heads = (
        bucketed.join(F.broadcast(firsts), BUCKET)
        .where(tu == F.col("t_first"))
        .groupBy(BUCKET)
        .agg(*[F.max(_valid_struct(s, keys)).alias(f"hd_{s}") for s in sensors])
    )
    summary = per_bucket.join(heads, BUCKET, "left")
    for s in sensors:
        lv = F.col(f"lv_{s}")
        summary = summary.withColumn(f"tl_{s}", F.when(lv["t"] == F.col("t_last"), lv))
    # For every boundary time, the last valid row at that time over all buckets.
    at_first = summary.select(F.col("t_first").alias("_bt"), *[F.col(f"hd_{s}").alias(s) for s in sensors])
    at_last = summary.select(F.col("t_last").alias("_bt"), *[F.col(f"tl_{s}").alias(s) for s in sensors])
    boundary = at_first.unionByName(at_last).groupBy("_bt").agg(*[F.max(s).alias(s) for s in sensors])
    bf = boundary.select(F.col("_bt").alias("t_first"), *[F.col(s).alias(f"btf_{s}") for s in sensors])
    bl = boundary.select(F.col("_bt").alias("t_last"), *[F.col(s).alias(f"btl_{s}") for s in sensors])
    summary = summary.join(bf, "t_first", "left").join(bl, "t_last", "left")

    # Windows over the summary: one row per bucket, so a single task is fine.
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(F.desc(BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    cols = [
        BUCKET,
        "cnt",
        F.coalesce(F.sum("cnt").over(before), F.lit(0)).cast("long").alias("offset"),
        "t_first",
        "t_last",
    ]
    for s in sensors:
        cols += [
            F.max(f"lv_{s}").over(before).alias(f"prev_{s}"),
            F.min(f"fv_{s}").over(after).alias(f"next_{s}"),
            F.min(f"fv_{s}").over(everything).alias(f"g_{s}"),
            F.col(f"btf_{s}"),
            F.col(f"btl_{s}"),
        ]
    return cut_lineage(summary.select(*cols))


def _interpolated(s: str, keys: Sequence[str], lead_in: str) -> Column:
    """Time interpolation of one sensor inside a bucket, given summary columns.

    ``lead_in`` decides rows before the first valid row in order: 'null' keeps
    them missing, 'first' gives them the first valid value (a backward fill).
    """
    tu = F.col(TU)
    v = F.col(s)
    part = Window.partitionBy(BUCKET)
    at_or_before = part.orderBy(tu).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    strictly_after = part.orderBy(F.col("_ntu")).rangeBetween(Window.unboundedPreceding, -1)
    a = _valid_struct(s, keys)
    p_in = F.max(a).over(at_or_before)
    n_in = F.min(a).over(strictly_after)
    p = F.greatest(
        p_in,
        F.col(f"prev_{s}"),
        F.when(tu == F.col("t_first"), F.col(f"btf_{s}")),
        F.when(tu == F.col("t_last"), F.col(f"btl_{s}")),
    )
    n = F.least(n_in, F.col(f"next_{s}"))
    g = F.col(f"g_{s}")
    before_first = g.isNull() | (_order_struct(keys) < _order_of(g, keys))
    lead_value = g["v"] if lead_in == "first" else F.lit(None).cast("double")
    slope_part = (n["v"] - p["v"]) * (tu - p["t"]).cast("double") / (n["t"] - p["t"]).cast("double")
    return (
        F.when(v.isNotNull(), v)
        .when(before_first, lead_value)
        .when(p["t"] == tu, p["v"])
        .when(n.isNull(), p["v"])
        .otherwise(p["v"] + slope_part)
    )


def _forward_filled(s: str, keys: Sequence[str]) -> Column:
    order = [F.col(TU), *[F.col(k) for k in keys]]
    earlier = Window.partitionBy(BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    last_valid = F.greatest(F.max(_valid_struct(s, keys)).over(earlier), F.col(f"prev_{s}"))
    return F.coalesce(F.col(s), last_valid["v"])


def _backward_filled(s: str, keys: Sequence[str]) -> Column:
    order = [F.col(TU).desc(), *[F.col(k).desc() for k in keys]]
    later = Window.partitionBy(BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    next_valid = F.least(F.min(_valid_struct(s, keys)).over(later), F.col(f"next_{s}"))
    return F.coalesce(F.col(s), next_valid["v"])


FILL_METHODS = ("interpolate", "forward", "backward", "all")


def fill_bucketed(
    bucketed: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    sensors: Sequence[str],
    method: str = "all",
) -> DataFrame:
    """Fill missing readings of ``sensors`` on bucketed rows.

    Methods: 'interpolate' (linear in elapsed time between the valid neighbours;
    rows before the first valid row stay missing), 'forward' (last valid reading
    earlier in order), 'backward' (next valid reading later in order) and 'all'
    (interpolate, then forward, then backward, as the batch job does).  Valid
    readings never change.  Keeps ``_bucket`` and ``_tu``; adds summary columns
    ``cnt`` and ``offset``.
    """
    if method not in FILL_METHODS:
        raise ValueError(f"unknown fill method {method!r}; expected one of {FILL_METHODS}")
    needed = [BUCKET, "cnt", "offset", "t_first", "t_last"]
    for s in sensors:
        needed += [f"prev_{s}", f"next_{s}", f"g_{s}", f"btf_{s}", f"btl_{s}"]
    # The summary has one row per bucket, and buckets are capped.
    joined = bucketed.withColumn("_ntu", -F.col(TU)).join(F.broadcast(summary.select(*needed)), BUCKET)
    out = []
    for s in sensors:
        if method == "interpolate":
            expr = _interpolated(s, keys, lead_in="null")
        elif method == "all":
            expr = _interpolated(s, keys, lead_in="first")
        elif method == "forward":
            expr = _forward_filled(s, keys)
        else:
            expr = _backward_filled(s, keys)
        out.append(expr.alias(s))
    keep = [c for c in bucketed.columns if c not in set(sensors)]
    return joined.select(*keep, "cnt", "offset", *out)


def with_position(bucketed: DataFrame, order_cols: Sequence[str], name: str = "position") -> DataFrame:
    """Add the 0-based place of each row in the global order of ``order_cols``."""
    rn = F.row_number().over(Window.partitionBy(BUCKET).orderBy(*[F.col(c) for c in order_cols]))
    return (
        bucketed.join(F.broadcast(bucket_offsets(bucketed).select(BUCKET, "offset")), BUCKET)
        .withColumn(name, (F.col("offset") + rn - 1).cast("long"))
        .drop("offset")
    )


def _row_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(BUCKET).orderBy(F.col(TU), *[F.col(k) for k in keys])


def rows_before(
    bucketed: DataFrame, summary: DataFrame, keys: Sequence[str], sensors: Sequence[str], rows: int, method: str = "all"
) -> DataFrame:
    """One row per bucket: ``_before``, the filled readings of the ``rows`` rows just before it, nearest first.

    The last rows of a bucket are filled like a bucket of their own: what lies before them in
    their bucket joins what its summary says about earlier buckets.  The result has at most
    ``rows`` entries per bucket, and buckets are capped.
    """
    backwards = Window.partitionBy(BUCKET).orderBy(F.col(TU).desc(), *[F.col(k).desc() for k in keys])
    numbered = bucketed.select(BUCKET, TU, *keys, *sensors).withColumn("_back", F.row_number().over(backwards))
    tails = cut_lineage(numbered.where(F.col("_back") <= rows))
    starts = tails.groupBy(BUCKET).agg(F.min(_order_struct(keys)).alias("_start"))
    earlier = (
        bucketed.join(F.broadcast(starts), BUCKET)
        .where(_order_struct(keys) < F.col("_start"))
        .groupBy(BUCKET)
        .agg(*[F.max(_valid_struct(s, keys)).alias(f"_earlier_{s}") for s in sensors])
    )
    first = F.col("_start")["t"]
    about = summary.join(starts, BUCKET).join(earlier, BUCKET, "left").select(
        BUCKET, "cnt", "offset", first.alias("t_first"), "t_last",
        *[F.greatest(f"prev_{s}", f"_earlier_{s}").alias(f"prev_{s}") for s in sensors],
        *[F.col(f"{part}_{s}") for s in sensors for part in ("next", "g", "btl")],
        # Later buckets hold rows of the first time here only if it is the last time too.
        *[F.when(first == F.col("t_last"), F.col(f"btl_{s}")).alias(f"btf_{s}") for s in sensors],
    )
    filled = fill_bucketed(tails, about, keys, sensors, method)
    # A row is among those before every bucket that starts up to ``rows`` places after it.
    place = F.col("offset") + F.col("cnt") - F.col("_back")
    reached = filled.select(place.alias("_place"), *sensors, F.explode(F.sequence(place + 1, place + rows)).alias("offset"))
    entry = F.struct("_place", *sensors)
    return (
        reached.join(summary.select(BUCKET, "offset"), "offset")
        .groupBy(BUCKET)
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("_before"))
    )


def rolling_features(
    filled: DataFrame,
    before: DataFrame,
    keys: Sequence[str],
    sensors: Sequence[str],
    window: int = 10,
) -> DataFrame:
    """Add ``<s>_roll_mean_<window>`` (mean of the row and the ``window - 1`` rows
    before it) and ``<s>_rate_of_change`` (value minus the previous row's value).

    Rows are counted, not time.  ``filled`` comes from :func:`fill_bucketed`.  Both features
    are row windows inside a bucket; what its first rows need from earlier buckets comes
    from ``before`` (:func:`rows_before` for ``window - 1`` rows), a small broadcast table.
    """
    w = _row_window(keys)
    frame = w.rowsBetween(-(window - 1), 0)
    rows = filled.join(F.broadcast(before), BUCKET, "left").withColumn("_i", F.row_number().over(w))
    # How many rows of the window lie in earlier buckets.
    outside = F.slice("_before", 1, F.greatest(F.lit(window) - F.col("_i"), F.lit(0)))
    rows = rows.withColumn("_outside", F.coalesce(outside, F.slice("_before", 1, 0)))
    features = []
    for s in sensors:
        present = F.filter(F.col("_outside")[s], lambda x: x.isNotNull())
        total = F.aggregate(present, F.lit(0.0), lambda a, x: a + x)
        shared = (F.coalesce(F.sum(s).over(frame), F.lit(0.0)) + total) / F.nullif(F.count(s).over(frame) + F.size(present), F.lit(0))
        across = F.size("_outside") > 0
        features.append(F.when(across, shared).otherwise(F.avg(s).over(frame)).alias(f"{s}_roll_mean_{window}"))
        previous = F.when(F.col("_i") == 1, F.get(F.col("_before")[s], F.lit(0))).otherwise(F.lag(s).over(w))
        features.append((F.col(s) - previous).alias(f"{s}_rate_of_change"))
    return rows.select("*", *features).drop("_i", "_before", "_outside")


def values_after(bucketed: DataFrame, keys: Sequence[str], column: str, rows: int) -> DataFrame:
    """One row per bucket: ``_after``, the values of ``column`` in the ``rows`` rows just after it, in order."""
    offsets = bucket_offsets(bucketed)
    heads = bucketed.select(BUCKET, column, F.row_number().over(_row_window(keys)).alias("_i")).where(F.col("_i") <= rows)
    place = F.col("offset") + F.col("_i") - 1
    # A row is among those after every bucket that ends up to ``rows`` places before it.
    placed = heads.join(F.broadcast(offsets), BUCKET).select(
        place.alias("_place"), column, F.explode(F.sequence(place - rows + 1, place)).alias("_end")
    )
    ends = offsets.select(BUCKET, (F.col("offset") + F.col("cnt")).alias("_end"))
    found = placed.join(ends, "_end").groupBy(BUCKET).agg(F.array_sort(F.collect_list(F.struct("_place", column))).alias("_after"))
    return found.select(BUCKET, F.transform("_after", lambda x: x[column]).alias("_after"))

"""Shifts of sensors away from their usual readings, within the runs and between two sets of runs.

Both need the readings of a sensor in order, and a sensor may have more of them than one task
can hold.  So the rows are cut into contiguous buckets (:mod:`wafertrace.operators.sequence`),
each bucket is read in order by itself, and a small table of what lies at the buckets' borders
joins the parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wafertrace.functions.columns import is_infinite, is_missing
from wafertrace.operators import sequence as S
from wafertrace.operators.profile import RUN, long_form
from wafertrace.operators.quantiles import exact_quantiles, quantile_column
from wafertrace.session import stored
from wafertrace.sources.runs import RUN_ID, mark_repeated, sensor_columns

#: Runs in a row on one side of the centre that count as a shift: the usual rule of control charts.
SHIFT_RUNS = 8
#: Factor of the two-sample Kolmogorov-Smirnov limit at a significance of 1 %.
KS_FACTOR = 1.628


def sustained_shifts(filled: DataFrame, sensors: Sequence[str], least_runs: int = SHIFT_RUNS) -> DataFrame:
    """Longest series of consecutive runs in which a sensor stays strictly on one side of its median.

    ``filled`` holds the bucketed rows of :func:`wafertrace.operators.sequence.fill_bucketed`
    with ``passed``.  Returns one row for each series of at least ``least_runs`` runs.  A reading
    that is missing or equals the median ends a series; a gap in time does not.
    """
    rows = stored(filled.select(S.BUCKET, S.TU, RUN_ID, "timestamp", "passed", "offset", "cnt", *sensors))
    pairs = F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in sensors])
    readings = rows.select(F.inline(pairs.cast("array<struct<sensor:string,value:double>>")))
    centres = {r["sensor"]: r[quantile_column(0.5)] for r in exact_quantiles(readings, "sensor", "value", [0.5]).collect()}

    def side(s: str) -> F.Column:
        centre = F.lit(centres.get(s))
        return F.when(F.col(s) > centre, 1).when(F.col(s) < centre, -1).otherwise(0)

    order = Window.partitionBy(S.BUCKET).orderBy(S.TU, RUN_ID)
    own = [S.BUCKET, S.TU, RUN_ID, "timestamp", "passed", "offset", "cnt"]
    placed = rows.select(*own, (F.col("offset") + F.row_number().over(order) - 1).alias("place"), *[side(s).alias(s) for s in sensors])
    # A series begins where the side differs from that of the run before, and at a bucket's first run.
    begins = [F.when(F.coalesce(F.lag(s).over(order) != F.col(s), F.lit(True)), F.col("place")).alias(f"_{s}") for s in sensors]
    sides = F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("side"), F.max(f"_{s}").over(order).alias("start")) for s in sensors])
    sides = sides.cast("array<struct<sensor:string,side:int,start:bigint>>")
    each = placed.select("*", *begins).select(*own, "place", sides.alias("sides")).select(*own, "place", F.inline("sides")).where("side != 0")
    parts = each.groupBy(S.BUCKET, "offset", "cnt", "sensor", "side", "start").agg(
        F.min_by(RUN_ID, "place").alias("first_run_id"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("passed") == 0).alias("failures"),
    )
    end = F.col("start") + F.col("runs")
    at_border = (F.col("start") == F.col("offset")) | (end == F.col("offset") + F.col("cnt"))
    parts = stored(parts.withColumn("at_border", at_border).where(F.col("at_border") | (F.col("runs") >= least_runs)))

    # At most two parts of each bucket and sensor touch a border: few enough to put in order by sensor.
    along = Window.partitionBy("sensor").orderBy("start")
    goes_on = (F.lag(end).over(along) == F.col("start")) & (F.lag("side").over(along) == F.col("side"))
    border = parts.where("at_border").withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    joined = border.withColumn("series", F.sum("new").over(along)).groupBy("sensor", "side", "series").agg(
        F.min_by("first_run_id", "start").alias("first_run_id"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("runs").alias("runs"),
        F.sum("failures").alias("failures"),
    )
    found = parts.where("not at_border").select(*joined.drop("series").columns).unionByName(joined.drop("series"))
    name = F.when(F.col("side") > 0, "above").otherwise("below").alias("side")
    return found.where(F.col("runs") >= least_runs).select("sensor", "first_run_id", name, "start_time", "end_time", "runs", "failures")


def _value_counts(history: DataFrame, exports: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Finite readings by sensor (``_idx``) and value: how many of the distinct runs, and of the exports, hold it."""
    marked = mark_repeated(history, [RUN_ID], "_again").withColumn(RUN, F.when(F.col("_again"), F.col(RUN_ID)))
    known = set(exports.columns)
    same = exports.select(*[F.col(s) if s in known else F.lit(None).cast("double").alias(s) for s in sensors])
    same = same.withColumn(RUN, F.lit(None).cast(history.schema[RUN_ID].dataType))
    both = long_form(marked, sensors, [RUN]).withColumn("exported", F.lit(False))
    both = both.unionByName(long_form(same, sensors, [RUN]).withColumn("exported", F.lit(True)))
    # Copies of a run are equal, so they meet in one group and count once.
    finite = both.where(~is_missing("value") & ~is_infinite("value"))
    runs = finite.groupBy("_idx", "value", "exported", RUN).agg(F.count(F.lit(1)).alias("n"))
    n = F.when(F.col(RUN).isNull(), F.col("n")).otherwise(1)
    return runs.groupBy("_idx", "value").agg(
        F.sum(F.when(F.col("exported"), 0).otherwise(n)).alias("old"), F.sum(F.when(F.col("exported"), n).otherwise(0)).alias("new")
    )


def distribution_shift(history: DataFrame, exports: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """Compare each sensor's readings in ``exports`` with those of the distinct runs of ``history``.

    ``distance`` is the largest difference between the shares of readings up to any value (the
    two-sample Kolmogorov-Smirnov distance), null if either side has no finite reading.
    ``is_shifted`` tells whether it exceeds its 1 % limit.  One row for each sensor of ``history``.
    """
    sensors = sensor_columns(history)
    if num_buckets is None:
        spark = history.sparkSession
        readings = (history.count() + exports.count()) * len(sensors)
        num_buckets = S.bucket_count(readings, least=spark.sparkContext.defaultParallelism)
    values = S.range_buckets(_value_counts(history, exports, sensors), ["_idx", "value"], num_buckets=num_buckets)

    # One row for each sensor and each border between buckets.
    sums = values.groupBy(S.BUCKET, "_idx").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    every = Window.partitionBy("_idx")
    earlier = every.orderBy(S.BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    about = sums.select(
        S.BUCKET, "_idx",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("old", "new")],
        *[F.sum(c).over(every).alias(f"{c}_all") for c in ("old", "new")],
    )
    upwards = Window.partitionBy(S.BUCKET, "_idx").orderBy("value")
    shares = [(F.col(f"{c}_before") + F.col(f"{c}_here")) / F.nullif(F.col(f"{c}_all"), F.lit(0)) for c in ("old", "new")]
    found = (
        values.select(S.BUCKET, "_idx", *[F.sum(c).over(upwards).alias(f"{c}_here") for c in ("old", "new")])
        .join(F.broadcast(about), [S.BUCKET, "_idx"])
        .groupBy("_idx")
        .agg(F.max("old_all").alias("old"), F.max("new_all").alias("new"), F.max(F.abs(shares[0] - shares[1])).alias("distance"))
    )
    names = history.sparkSession.createDataFrame(list(enumerate(sensors)), "_idx int, sensor string")
    old, new = (F.coalesce(c, F.lit(0)).cast("long") for c in ("old", "new"))
    limit = KS_FACTOR * F.sqrt(1 / F.col("history_readings") + 1 / F.col("export_readings"))
    rows = names.join(found, "_idx", "left").select("sensor", old.alias("history_readings"), new.alias("export_readings"), "distance")
    return rows.withColumn("is_shifted", F.when(F.col("distance").isNull(), F.lit(False)).otherwise(F.col("distance") > limit))

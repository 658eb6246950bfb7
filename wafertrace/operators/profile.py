"""Column profiling of the wide runs table, all sensors in one pass.

The wide table is read once and turned into long form with ``posexplode`` over an array of
the sensor columns.  Runs that may have been delivered more than once are marked by a bitmap
of fixed size (:mod:`wafertrace.functions.membership`).  Readings are grouped by sensor and,
for marked runs only, by run, so copies meet in one group and count once.  A second small
aggregation merges the two parts of each sensor: counts, means and squared deviations.

Aggregation is partial on the map side: the shuffle carries one small buffer per sensor and
task, and one per sensor and marked run.  Statistics a query does not select are pruned by
Catalyst.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafertrace.functions.columns import is_infinite, is_missing, passed_flag
from wafertrace.sources.runs import LABEL, RUN_ID, distinct_runs, mark_repeated, sensor_columns, sensor_position

#: Named aggregates of a reading's column, over the rows that meet a condition.
Measures = Callable[[Column, Column], dict[str, Column]]

# Percentiles reported by the one-pass percentile summary.
PROFILE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _name_lookup(sensors: Sequence[str]) -> tuple[Column, Column]:
    """Map the exploded array index back to the sensor name and its number."""
    # One literal each, not one for each of the sensors: building thousands of columns takes seconds.
    names = F.from_json(F.lit(json.dumps(list(sensors))), "array<string>")
    numbers = F.from_json(F.lit(json.dumps([sensor_position(s, i) for i, s in enumerate(sensors)])), "array<int>")
    idx = F.col("_idx") + 1
    return F.element_at(names, idx), F.element_at(numbers, idx)


def long_form(df: DataFrame, sensors: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (run, sensor): ``keep`` columns, ``_idx`` (array index) and ``value``."""
    quoted = ["`" + s.replace("`", "``") + "`" for s in sensors]
    readings = F.expr(f"cast(array({', '.join(quoted)}) as array<double>)")
    return df.select(*keep, F.posexplode(readings).alias("_idx", "value"))


def distinct_long_form(
    runs: DataFrame, sensors: Sequence[str], key: Sequence[str] = (RUN_ID,), dedupe: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Long form with each (run, sensor) reading once.

    Runs are de-duplicated while still wide (one shuffle of each wide row by run
    key, with copies of a heavily repeated run merged map-side), and only then
    exploded: exploding first would shuffle one row per (run, sensor).
    """
    cols = list(dict.fromkeys([*key, *keep]))
    base = distinct_runs(runs, [*keep, *sensors], key=key) if dedupe else runs
    return long_form(base, sensors, keep=cols)


#: Key of a run that may have copies (null: it surely has none), and its one reading.
RUN, READING = "_run", "_reading"


def readings_by_delivery(
    runs: DataFrame, sensors: Sequence[str], measures: Measures, key: Sequence[str] = (RUN_ID,), dedupe: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Both parts of each sensor's statistics: ``measures`` of the runs without copies and of the others.

    One row for each sensor (``_idx``).  ``measures`` gives named aggregates of a reading's column
    and of a condition on its rows; their columns come back with the endings ``_a`` and ``_b``.
    The ``keep`` columns of a run ride along.
    """
    marked = mark_repeated(runs, key, "_again") if dedupe else runs.withColumn("_again", F.lit(False))
    rows = marked.withColumn(RUN, F.when(F.col("_again"), F.struct(*key) if len(key) > 1 else F.col(key[0])))
    value, single = F.col("value"), F.col(RUN).isNull()
    parts = long_form(rows, sensors, keep=[RUN, *keep]).groupBy("_idx", RUN).agg(
        *[m.alias(f"{name}_a") for name, m in measures(value, F.lit(True)).items()],
        F.max(value).alias(READING),
        *[F.max(c).alias(c) for c in keep],
    )
    return parts.groupBy("_idx").agg(
        *[F.max(F.when(single, F.col(f"{name}_a"))).alias(f"{name}_a") for name in measures(value, F.lit(True))],
        *[m.alias(f"{name}_b") for name, m in measures(F.col(READING), ~single).items()],
    )


def added(name: str) -> Column:
    """A count or sum over both parts."""
    return F.coalesce(f"{name}_a", F.lit(0)) + F.coalesce(f"{name}_b", F.lit(0))


def merged_products(products: str, x: str, y: str, count: str) -> Column:
    """Sum of the products of two columns' deviations from their means, over both parts.

    ``products`` names each part's own sum of products, ``x`` and ``y`` its means.
    """
    n_a, n_b = (F.coalesce(f"{count}_{part}", F.lit(0)).cast("double") for part in "ab")
    apart = (F.col(f"{x}_b") - F.col(f"{x}_a")) * (F.col(f"{y}_b") - F.col(f"{y}_a"))
    both = F.col(f"{products}_a") + F.col(f"{products}_b") + apart * n_a * n_b / (n_a + n_b)
    return F.when(n_b == 0, F.col(f"{products}_a")).when(n_a == 0, F.col(f"{products}_b")).otherwise(both)


def sample_variance(name: str) -> Column:
    """Sample variance over both parts; exactly 0 if all values are equal, null for fewer than two."""
    n = added(name)
    equal = F.least(f"{name}_min_a", f"{name}_min_b") == F.greatest(f"{name}_max_a", f"{name}_max_b")
    squares = merged_products(f"{name}_squares", f"{name}_mean", f"{name}_mean", name)
    return F.when(n > 1, F.when(equal & ~is_infinite(F.coalesce(f"{name}_min_a", f"{name}_min_b")), 0.0).otherwise(squares / (n - 1)))


def value_measures(value: Column, rows: Column) -> dict[str, Column]:
    """Counts, and the moments of the present (neither null nor NaN) and of the finite readings."""
    present = F.when(rows & ~is_missing(value), value)
    found = {
        "runs": F.count_if(rows),
        "nulls": F.count_if(rows & value.isNull()),
        "nans": F.count_if(rows & F.isnan(value)),
        "infinites": F.count_if(rows & is_infinite(value)),
    }
    for name, chosen in (("present", present), ("finite", F.when(~is_infinite(present), present))):
        found |= {
            name: F.count(chosen),
            f"{name}_mean": F.avg(chosen),
            f"{name}_squares": F.var_pop(chosen) * F.count(chosen),
            f"{name}_min": F.min(chosen),
            f"{name}_max": F.max(chosen),
            f"{name}_sum": F.sum(chosen),
        }
    return found


def sensor_stats(
    runs: DataFrame,
    sensors: Sequence[str] | None = None,
    key: Sequence[str] = (RUN_ID,),
    dedupe: bool = True,
) -> DataFrame:
    """Per-sensor counts and moments over the distinct runs.

    With ``dedupe`` off every row counts as its own run (for sources whose rows
    are runs by construction).

    Columns: sensor, position, runs, nulls, nans, infinites, finite, present,
    missing_ratio, variance (over present readings), min, max, mean, stddev (over
    finite readings).
    """
    sensors = list(sensors) if sensors is not None else sensor_columns(runs)
    parts = readings_by_delivery(runs, sensors, value_measures, key, dedupe)
    name, number = _name_lookup(sensors)
    counts = {c: added(c).cast("long") for c in ("runs", "nulls", "nans", "infinites", "finite", "present")}
    return parts.select(
        name.alias("sensor"),
        number.cast("int").alias("position"),
        *[c.alias(n) for n, c in counts.items()],
        ((counts["nulls"] + counts["nans"]) / counts["runs"]).alias("missing_ratio"),
        sample_variance("present").alias("variance"),
        F.least("finite_min_a", "finite_min_b").alias("min"),
        F.greatest("finite_max_a", "finite_max_b").alias("max"),
        F.try_divide(added("finite_sum"), counts["finite"]).alias("mean"),
        F.sqrt(sample_variance("finite")).alias("stddev"),
    )


def sensor_missing_ratio(runs: DataFrame) -> DataFrame:
    """Share of runs whose reading is null or NaN, for every sensor column."""
    return sensor_stats(runs).select("sensor", "position", "missing_ratio")


def sensor_variance(runs: DataFrame) -> DataFrame:
    """Sample variance (n - 1) of the present (non-null, non-NaN) readings.

    Null with fewer than two present readings, NaN when a present reading is
    infinite, 0 for a constant column.
    """
    return sensor_stats(runs).select("sensor", "present", "variance")


def sensor_profile(runs: DataFrame) -> DataFrame:
    """Nulls, NaNs, infinities and finite-value moments of every sensor column."""
    return sensor_stats(runs).select(
        "sensor", "runs", "nulls", "nans", "infinites", "finite", "min", "max", "mean", "stddev"
    )


def approx_sensor_percentiles(
    runs: DataFrame,
    percentiles: Sequence[int] = PROFILE_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles of each sensor's finite readings, all sensors in one pass.

    ``percentile_approx`` keeps a bounded quantile sketch per sensor and task and
    merges the sketches, so no task ever holds a sensor's values.  With the default
    accuracy a returned value's rank is within n / 10000 of the target rank.
    """
    sensors = sensor_columns(runs)
    v = F.col("value")
    finite = F.when(~is_missing(v) & ~is_infinite(v), v)
    fractions = F.array(*[F.lit(p / 100.0) for p in percentiles])
    agg = distinct_long_form(runs, sensors).groupBy("_idx").agg(
        F.count(finite).alias("n"),
        F.percentile_approx(finite, fractions, accuracy).alias("values"),
    )
    name, _ = _name_lookup(sensors)
    pcts = F.array(*[F.lit(p) for p in percentiles])
    return agg.where(F.col("n") > 0).select(
        name.alias("sensor"),
        F.inline(F.arrays_zip(pcts.alias("percentile"), F.col("values").alias("value"))),
    ).select("sensor", F.col("percentile").cast("int"), F.col("value").cast("double"))


def all_sensor_outcome_correlation(runs: DataFrame) -> DataFrame:
    """Pearson correlation of every raw sensor with the passed flag.

    Pairs are the distinct runs whose reading is neither null nor NaN.  The
    correlation is null with fewer than two pairs, for a constant reading or label
    over the pairs, or when any paired reading is infinite.  Readings are raw.
    """
    sensors = sensor_columns(runs)

    def measures(value: Column, rows: Column) -> dict[str, Column]:
        x = F.when(rows & ~is_missing(value), value)
        y = F.when(x.isNotNull(), F.col("passed").cast("double"))
        found = {"pairs": F.count(x), "infinites": F.count_if(is_infinite(x)), "xy": F.regr_sxy(y, x)}
        for name, c in (("x", x), ("y", y)):
            found |= {f"{name}_mean": F.avg(c), f"{name}_squares": F.var_pop(c) * F.count(c), f"{name}_min": F.min(c), f"{name}_max": F.max(c)}
        return found

    base = runs.withColumn("passed", passed_flag(LABEL))
    parts = readings_by_delivery(base, sensors, measures, keep=["passed"])
    xy = merged_products("xy", "x_mean", "y_mean", "pairs")
    xx, yy = (merged_products(f"{c}_squares", f"{c}_mean", f"{c}_mean", "pairs") for c in "xy")
    varies = [F.least(f"{c}_min_a", f"{c}_min_b") < F.greatest(f"{c}_max_a", f"{c}_max_b") for c in "xy"]
    defined = (added("pairs") >= 2) & (added("infinites") == 0) & varies[0] & varies[1]
    name, _ = _name_lookup(sensors)
    return parts.select(
        name.alias("sensor"),
        added("pairs").cast("long").alias("pairs"),
        F.when(defined, F.try_divide(xy, F.sqrt(xx * yy))).alias("correlation"),
    )

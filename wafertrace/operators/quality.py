"""Data-quality checks on the chosen sensors, before any filling.

None of these change or remove a row; they count and report.  Each works on the
readings table (one row per distinct run: key, ``timestamp``, ``sensor_NN``
columns, ``label``) or on the raw runs table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wafertrace.functions.columns import duration_text, micros, month_text, passed_flag, pct
from wafertrace.operators.quantiles import approx_quantiles, exact_quantiles, quantile_column
from wafertrace.operators.selection import ChosenSensor

# Gap threshold of the freshness check, and the fence factor of the outlier check.
DEFAULT_GAP_THRESHOLD_US = 6 * 3600 * 1_000_000
DEFAULT_FENCE_FACTOR = 3.0
SEVERITY = "warning"


def long_readings(readings: DataFrame, sensors: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per (run, chosen sensor): ``keep`` columns, ``sensor`` and ``value``."""
    pairs = F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).cast("double").alias("value")) for s in sensors])
    pairs = pairs if sensors else pairs.cast("array<struct<sensor:string,value:double>>")
    return readings.select(*keep, F.inline(pairs))


def duplicate_timestamps(runs: DataFrame, key: str = "run_id", time_col: str = "run_time") -> DataFrame:
    """Runs beyond the first at each time (distinct runs minus distinct times)."""
    agg = runs.agg(F.count_distinct(key).alias("_runs"), F.count_distinct(time_col).alias("distinct_times"))
    return agg.select((F.col("_runs") - F.col("distinct_times")).alias("duplicate_timestamps"), "distinct_times")


def null_counts(readings: DataFrame, chosen: Sequence[ChosenSensor]) -> DataFrame:
    """Missing readings per chosen sensor, zero counts included; no rows without sensors."""
    if not chosen:
        return readings.sparkSession.createDataFrame([], "sensor string, source_column string, null_count long")
    agg = readings.agg(*[F.count_if(F.col(c.sensor_id).isNull()).alias(c.sensor_id) for c in chosen])
    rows = F.array(
        *[
            F.struct(
                F.lit(c.sensor_id).alias("sensor"),
                F.lit(c.source_column).alias("source_column"),
                F.col(c.sensor_id).cast("long").alias("null_count"),
            )
            for c in chosen
        ]
    )
    return agg.select(F.inline(rows))


def iqr_bounds(
    readings: DataFrame,
    sensors: Sequence[str],
    fence_factor: float = DEFAULT_FENCE_FACTOR,
    approximate: bool = False,
) -> DataFrame:
    """Quartiles and fences of each sensor's present readings.

    q1 and q3 are exact (linear interpolation between order statistics) unless
    ``approximate`` is set, in which case they come from a bounded quantile
    sketch and are readings whose rank is within n / 10000 of the target.
    Columns: sensor, q1, q3, lo = q1 - k * iqr, hi = q3 + k * iqr.
    """
    long = long_readings(readings, sensors, [])
    quantiles = approx_quantiles if approximate else exact_quantiles
    q = quantiles(long, "sensor", "value", (0.25, 0.75))
    q1 = F.col(quantile_column(0.25))
    q3 = F.col(quantile_column(0.75))
    iqr = q3 - q1
    return q.select(
        "sensor",
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - F.lit(fence_factor) * iqr).alias("lo"),
        (q3 + F.lit(fence_factor) * iqr).alias("hi"),
    )


def _outside(value: Column) -> Column:
    return (value < F.col("lo")) | (value > F.col("hi"))


def flag_outliers(readings: DataFrame, sensors: Sequence[str], bounds: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Long readings with their sensor's fences and an ``is_outlier`` flag.

    The fence table has one row per chosen sensor, so broadcasting it is safe.
    A null reading is never an outlier; a reading on a fence is not one either.
    """
    long = long_readings(readings, sensors, keep)
    joined = long.join(F.broadcast(bounds.select("sensor", "lo", "hi")), "sensor", "left")
    return joined.withColumn("is_outlier", F.coalesce(_outside(F.col("value")), F.lit(False)))


def outlier_counts(readings: DataFrame, sensors: Sequence[str], bounds: DataFrame) -> DataFrame:
    """Readings strictly outside their fences, per sensor, zero counts included."""
    flagged = flag_outliers(readings, sensors, bounds, keep=[])
    return flagged.groupBy("sensor").agg(F.count_if("is_outlier").alias("outlier_count"))


def outlier_runs(
    readings: DataFrame, sensors: Sequence[str], bounds: DataFrame, key: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Every reading outside its fences, with its run, fences and passed flag."""
    flagged = flag_outliers(readings, sensors, bounds, keep=[*key, "timestamp", "label"])
    return flagged.where("is_outlier").select(
        *key, "timestamp", "sensor", "value", "lo", "hi", passed_flag("label").alias("passed")
    )


def outlier_failure_lift(readings: DataFrame, sensors: Sequence[str], bounds: DataFrame) -> DataFrame:
    """Failure rates of runs with and without an outlier reading, per sensor."""
    flagged = flag_outliers(readings, sensors, bounds, keep=["label"]).withColumn("_failed", passed_flag("label") == 0)
    agg = flagged.groupBy("sensor").agg(
        F.count_if("is_outlier").alias("outlier_runs"),
        F.count_if(F.col("is_outlier") & F.col("_failed")).alias("outlier_failures"),
        F.count_if(~F.col("is_outlier")).alias("other_runs"),
        F.count_if(~F.col("is_outlier") & F.col("_failed")).alias("other_failures"),
    )
    return agg.select(
        "sensor",
        "outlier_runs",
        "outlier_failures",
        "other_runs",
        "other_failures",
        pct("outlier_failures", "outlier_runs").alias("outlier_failure_pct"),
        pct("other_failures", "other_runs").alias("other_failure_pct"),
    )


def time_slots(times: DataFrame, time_col: str, threshold_us: int, extra: Sequence[Column] = ()) -> DataFrame:
    """Per slot of ``threshold_us`` width: first and last time (microseconds).

    Two times in one slot are less than the threshold apart, so a gap longer than
    the threshold can only lie between consecutive non-empty slots.  The slot
    table grows with the time span covered, not with the number of runs.
    """
    base = times.withColumn("_t", micros(time_col)).withColumn("slot", F.floor(F.col("_t") / F.lit(threshold_us)))
    return base.groupBy("slot").agg(F.min("_t").alias("t_min"), F.max("_t").alias("t_max"), *extra)


def gap_list(times: DataFrame, time_col: str = "run_time", threshold_us: int = DEFAULT_GAP_THRESHOLD_US) -> DataFrame:
    """Every gap strictly longer than the threshold between consecutive distinct times.

    Columns: gap_start_us, gap_end_us, gap_us.
    """
    slots = time_slots(times, time_col, threshold_us)
    # One row per non-empty slot: a single ordered window over it is small.
    prev_end = F.lag("t_max").over(Window.orderBy("slot"))
    return (
        slots.select(prev_end.alias("gap_start_us"), F.col("t_min").alias("gap_end_us"))
        .withColumn("gap_us", F.col("gap_end_us") - F.col("gap_start_us"))
        .where(F.col("gap_us") > F.lit(threshold_us))
    )


def freshness_gaps(
    times: DataFrame, time_col: str = "run_time", threshold_us: int = DEFAULT_GAP_THRESHOLD_US
) -> DataFrame:
    """One row: gap_count (gaps longer than the threshold) and longest_gap_us."""
    gaps = gap_list(times, time_col, threshold_us)
    return gaps.agg(F.count(F.lit(1)).alias("gap_count"), F.max("gap_us").cast("long").alias("longest_gap_us"))


# Free-text actions of the quality log, in this library's own words.
ACTION_DUPLICATES = "none: the run id orders runs of one second"
ACTION_NULLS = "the fact table holds an estimate from the neighbouring runs"
ACTION_OUTLIERS = "none: the fact table holds the reading as it came"
ACTION_GAPS_PREFIX = "no runs for up to "

QUALITY_LOG_COLUMNS = ("check", "severity", "count", "action")


def quality_log(
    duplicates: DataFrame,
    nulls: DataFrame,
    outliers: DataFrame,
    gaps: DataFrame,
) -> DataFrame:
    """One row per finding with a non-zero count, listed by severity, then check.

    Inputs are the outputs of :func:`duplicate_timestamps`, :func:`null_counts`,
    :func:`outlier_counts` and :func:`freshness_gaps`.  Clean data gives an empty
    table with all four columns.
    """
    sev = F.lit(SEVERITY).alias("severity")
    rows = [
        duplicates.select(
            F.lit("duplicate_timestamps").alias("check"), sev,
            F.col("duplicate_timestamps").cast("long").alias("count"), F.lit(ACTION_DUPLICATES).alias("action"),
        ),
        nulls.select(
            F.concat(F.lit("null_"), F.col("sensor")).alias("check"), sev,
            F.col("null_count").cast("long").alias("count"), F.lit(ACTION_NULLS).alias("action"),
        ),
        outliers.select(
            F.concat(F.lit("outlier_"), F.col("sensor")).alias("check"), sev,
            F.col("outlier_count").cast("long").alias("count"), F.lit(ACTION_OUTLIERS).alias("action"),
        ),
        gaps.select(
            F.lit("freshness_gaps").alias("check"), sev,
            F.col("gap_count").cast("long").alias("count"),
            F.concat(F.lit(ACTION_GAPS_PREFIX), duration_text("longest_gap_us")).alias("action"),
        ),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.where(F.col("count") > 0).orderBy("severity", "check")


def quality_by_category(log: DataFrame) -> DataFrame:
    """Sum of counts by the leading lower-case word of ``check``, ascending.

    Checks that do not start with a lower-case letter are dropped.
    """
    cat = F.regexp_substr(F.col("check"), F.lit("^[a-z]+"))
    return (
        log.select(cat.alias("category"), "count")
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("count").cast("long").alias("count"))
        .orderBy("count", "category")
    )


def monthly_quality_counts(readings: DataFrame, sensors: Sequence[str], bounds: DataFrame) -> DataFrame:
    """Per month with runs: runs, duplicate timestamps, null and outlier readings."""
    base = readings.withColumn("month", month_text("timestamp"))
    per_run = base.groupBy("month").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("timestamp").alias("_times"),
        F.sum(sum((F.col(s).isNull().cast("long") for s in sensors), F.lit(0).cast("long"))).alias("null_readings"),
    )
    outliers = (
        flag_outliers(base, sensors, bounds, keep=["month"])
        .groupBy("month")
        .agg(F.count_if("is_outlier").alias("outlier_readings"))
    )
    return per_run.join(outliers, "month", "left").select(
        "month",
        "runs",
        (F.col("runs") - F.col("_times")).alias("duplicate_timestamps"),
        F.coalesce("null_readings", F.lit(0)).cast("long").alias("null_readings"),
        F.coalesce("outlier_readings", F.lit(0)).cast("long").alias("outlier_readings"),
    )


def _one_row_join(df: DataFrame, scalar_row: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row of a small table."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(scalar_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def hot_timestamps(
    runs: DataFrame, key: str = "run_id", time_col: str = "run_time", top: int = 10
) -> DataFrame:
    """The ``top`` run times with the most distinct runs, ties by earlier time.

    Counting distinct runs per time aggregates by (time, run) first, so a time
    holding a large share of all runs is spread over many tasks.
    """
    per_time = runs.groupBy(time_col).agg(F.count_distinct(key).alias("runs"))
    top_rows = per_time.orderBy(F.desc("runs"), F.asc(time_col)).limit(top)
    total = runs.agg(F.count_distinct(key).alias("_total"))
    rank = F.row_number().over(Window.orderBy(F.desc("runs"), F.asc(time_col)))
    return _one_row_join(top_rows, total).select(
        time_col,
        F.col("runs").cast("long").alias("runs"),
        (F.col("runs") / F.col("_total")).alias("share"),
        rank.cast("int").alias("rank"),
    )


def repeated_run_deliveries(runs: DataFrame, key: str = "run_id", time_col: str = "run_time") -> DataFrame:
    """Runs that appear in more than one row, with their number of copies."""
    return (
        runs.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.first(time_col).alias(time_col))
        .where(F.col("copies") > 1)
        .select(key, time_col, F.col("copies").cast("long"))
    )


def approx_distinct_timestamps(
    runs: DataFrame, key: str = "run_id", time_col: str = "run_time", rsd: float = 0.01
) -> DataFrame:
    """Per month and overall (null month): estimated distinct times, exact distinct runs.

    The estimate is a HyperLogLog++ sketch (``approx_count_distinct``) whose
    relative standard deviation is ``rsd``; its memory is fixed per group.
    """
    base = runs.select(key, time_col, month_text(time_col).alias("month"))
    return base.rollup("month").agg(
        F.approx_count_distinct(time_col, rsd).cast("long").alias("distinct_times_estimate"),
        F.count_distinct(key).cast("long").alias("runs"),
    )

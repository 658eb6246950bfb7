"""Further analyses of failures and sensors over time.

All are aggregations or windows whose single-task parts run on tables that grow
with the time span (days, six-hour slots, months) or the number of chosen
sensors, never with the number of runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wafertrace.functions.columns import from_micros, month_text, pct
from wafertrace.operators import sequence as S
from wafertrace.operators.quality import DEFAULT_GAP_THRESHOLD_US, time_slots
from wafertrace.plans.reports import outcome_label


def failure_rate_rollup(runs: DataFrame, time_col: str = "timestamp", passed: str = "passed") -> DataFrame:
    """Runs and failures by (year, month, day) with subtotals and a grand total."""
    d = F.to_date(time_col)
    base = runs.select(
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"), F.col(passed)
    )
    agg = base.rollup("year", "month", "day").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col(passed) == 0).alias("failures")
    )
    return agg.select(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"),
        F.col("runs").cast("long"), F.col("failures").cast("long"),
        pct("failures", "runs").alias("failure_rate_pct"),
    )


def rolling_failure_rate_7d(runs: DataFrame, time_col: str = "timestamp", passed: str = "passed", days: int = 7) -> DataFrame:
    """For each day with runs: runs and failures over that day and the 6 days before."""
    daily = runs.groupBy(F.to_date(time_col).alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col(passed) == 0).alias("failures")
    )
    # One row per day with runs; a calendar-day range frame over it.
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    runs_7d = F.sum("runs").over(w).cast("long")
    fails_7d = F.sum("failures").over(w).cast("long")
    return daily.select(
        "day", runs_7d.alias("runs_7d"), fails_7d.alias("failures_7d"), pct(fails_7d, runs_7d).alias("failure_rate_pct_7d")
    ).orderBy("day")


def production_sessions(
    runs: DataFrame, time_col: str = "timestamp", passed: str = "passed", threshold_us: int = DEFAULT_GAP_THRESHOLD_US
) -> DataFrame:
    """Split the timeline into sessions at gaps longer than the threshold.

    Runs are first summarised per slot of threshold width; no session boundary
    can fall inside a slot, so sessions are runs of consecutive slots.
    """
    slots = time_slots(
        runs, time_col, threshold_us,
        extra=[F.count(F.lit(1)).alias("runs"), F.count_if(F.col(passed) == 0).alias("failures")],
    )
    w = Window.orderBy("slot")
    starts = (F.lag("t_max").over(w).isNull()) | (F.col("t_min") - F.lag("t_max").over(w) > F.lit(threshold_us))
    numbered = slots.withColumn("_start", starts.cast("int")).withColumn(
        "session", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long")
    )
    return (
        numbered.groupBy("session")
        .agg(
            F.min("t_min").alias("_s"), F.max("t_max").alias("_e"),
            F.sum("runs").cast("long").alias("runs"), F.sum("failures").cast("long").alias("failures"),
        )
        .select("session", from_micros("_s").alias("start_time"), from_micros("_e").alias("end_time"), "runs", "failures")
        .orderBy("session")
    )


def _long_sensors(fact: DataFrame, sensors: Sequence[str], keep: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in sensors])
    return fact.select(*keep, F.inline(pairs))


def sensor_monthly_means_by_outcome(fact: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Mean and sample standard deviation per (month, sensor, outcome) with runs."""
    long = _long_sensors(fact, sensors, [month_text("timestamp").alias("month"), outcome_label().alias("outcome")])
    return long.groupBy("month", "sensor", "outcome").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev")
    )


#: Rows in the lead-up of a run: the run itself and those just before it.
LEAD_UP_RUNS = 10


def sensor_lead_up_by_outcome(
    filled: DataFrame, after: DataFrame, keys: Sequence[str], sensors: Sequence[str], runs: int = LEAD_UP_RUNS
) -> DataFrame:
    """Each sensor's readings 0 to ``runs`` - 1 rows before failed and before passed runs: count, mean and deviation.

    ``filled`` holds bucketed rows with ``passed``, and ``after`` the outcomes that follow each
    bucket (:func:`wafertrace.operators.sequence.values_after`).  Every row looks ahead: its
    readings count once for each of the runs whose lead-up it belongs to.
    """
    order = [F.col(S.TU), *[F.col(k) for k in keys]]
    ahead = Window.partitionBy(S.BUCKET).orderBy(*order).rowsBetween(0, runs - 1)
    rows = filled.join(F.broadcast(after), S.BUCKET, "left").withColumn("_own", F.collect_list("passed").over(ahead))
    outcomes = F.slice(F.concat("_own", F.coalesce("_after", F.slice("_own", 1, 0))), 1, runs)
    long = rows.select(*sensors, F.posexplode(outcomes).alias("runs_before", "passed"))
    found = long.groupBy("runs_before", "passed").agg(
        *[
            F.struct(F.lit(s).alias("sensor"), F.count(F.lit(1)).alias("runs"), F.avg(s).alias("mean"), F.stddev_samp(s).alias("stddev")).alias(s)
            for s in sensors
        ]
    )
    each = F.array(*sensors) if sensors else F.array().cast("array<struct<sensor:string,runs:bigint,mean:double,stddev:double>>")
    return found.select(outcome_label().alias("outcome"), "runs_before", F.inline(each)).select(
        "sensor", "outcome", "runs_before", "runs", "mean", "stddev"
    )


def failure_rate_by_sensor_decile(
    fact: DataFrame, sensors: Sequence[str], key: Sequence[str] = ("run_id",), rows_per_bucket: int | None = None
) -> DataFrame:
    """Failure rate within each tenth of each sensor's readings.

    Runs are numbered r = 1..n per sensor by (value, timestamp, key) with a
    distributed range sort, and decile = floor(10 * (r - 1) / n) + 1.
    """
    long = _long_sensors(fact, sensors, [*key, "timestamp", "passed"])
    order = ["sensor", "value", "timestamp", *key]
    kwargs = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    ranked = S.with_position(S.range_buckets(long, order, **kwargs), order, name="_pos")
    bounds = ranked.groupBy("sensor").agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    # One row per chosen sensor.
    decile = F.floor(F.lit(10) * (F.col("_pos") - F.col("_start")) / F.col("_n")) + 1
    return (
        ranked.join(F.broadcast(bounds), "sensor")
        .withColumn("decile", decile.cast("int"))
        .groupBy("sensor", "decile")
        .agg(
            F.count(F.lit(1)).alias("runs"), F.count_if(F.col("passed") == 0).alias("failures"),
            F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        )
        .select("sensor", "decile", "runs", "failures", "min_value", "max_value", pct("failures", "runs").alias("failure_rate_pct"))
    )


def sensor_correlation_matrix(fact: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered pair of sensors, in one aggregate."""
    from wafertrace.functions.columns import pearson

    names = sorted(sensors)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    agg = fact.agg(*[pearson(F.col(a), F.col(b)).alias(f"{a}|{b}") for a, b in pairs])
    rows = F.array(
        *[F.struct(F.lit(a).alias("sensor_a"), F.lit(b).alias("sensor_b"), F.col(f"`{a}|{b}`").alias("correlation")) for a, b in pairs]
    )
    return agg.select(F.inline(rows))


#: A sensor drifts if its monthly mean moves by at least this share of its standard deviation each month.
DRIFT_THRESHOLD = 0.05


def sensor_drift_trend(runs: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Least-squares slope of each sensor's monthly means against the months elapsed.

    Every month with runs weighs the same.  ``slope_per_month`` is null with fewer than two
    such months; ``relative_slope`` divides it by the standard deviation of all readings.
    """
    pairs = F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in sensors])
    month = F.year("timestamp") * 12 + F.month("timestamp")
    long = runs.select(month.alias("month"), F.inline(pairs))
    monthly = long.groupBy("sensor", "month").agg(F.avg("value").alias("mean")).where("mean is not null")
    spread = long.groupBy("sensor").agg(F.stddev_samp("value").alias("spread"))
    trend = monthly.groupBy("sensor").agg(
        F.count(F.lit(1)).cast("int").alias("months"), F.regr_slope("mean", "month").alias("slope")
    )
    slope = F.when(F.col("months") > 1, F.col("slope"))
    rows = trend.join(spread, "sensor").select("sensor", "months", slope.alias("slope_per_month"), "spread")
    rows = rows.withColumn("relative_slope", F.try_divide("slope_per_month", "spread"))
    drifting = F.coalesce(F.abs("relative_slope") >= DRIFT_THRESHOLD, F.lit(False))
    return rows.select("sensor", "months", "slope_per_month", "relative_slope", drifting.alias("is_drifting"))


def score_calibration(scored: DataFrame, key: Sequence[str] = ("run_id",)) -> DataFrame:
    """Predicted against observed failure rate in tenths of the runs by ``fail_probability``.

    The runs are numbered over many tasks; only the ten results come together.
    """
    order = ["fail_probability", "timestamp", *key]
    ranked = S.with_position(S.range_buckets(scored, order), order)
    decile = F.floor(10 * F.col("position") / max(ranked.count(), 1)) + 1
    chance = F.col("fail_probability")
    rows = ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("passed") == 0).alias("failures"),
        F.min(chance).alias("min_probability"),
        F.max(chance).alias("max_probability"),
        F.avg(chance).alias("mean_probability"),
    )
    return rows.withColumn("failure_rate", F.col("failures") / F.col("runs")).orderBy("decile")

"""The batch job: choose sensors, log data quality, fill, add features, store.

Stages, each a lazy DataFrame step:

1. Profile every sensor column in one aggregate and choose up to ``n_sensors``
   (:mod:`wafertrace.operators.selection`); only the chosen names reach the driver.
2. Project the chosen sensors (one row per run) and lay the rows out in range
   buckets of the (time, key) order, frozen by a reliable checkpoint.
3. Quality checks on the unfilled readings (:mod:`wafertrace.operators.quality`).
4. Fill all chosen sensors and add rolling features on the top ones
   (:mod:`wafertrace.operators.sequence`).
5. Store the fact, sensor and quality tables (:mod:`wafertrace.sources.tables`).

Interpolation reads later runs, so the stored features describe the past and
must not be used as-is to forecast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafertrace.functions.columns import passed_flag
from wafertrace.operators import quality as Q
from wafertrace.operators import sequence as S
from wafertrace.operators.profile import sensor_stats
from wafertrace.operators.relabel import apply_verdicts, latest_verdicts
from wafertrace.operators.selection import (
    DEFAULT_MAX_MISSING,
    DEFAULT_SENSOR_COUNT,
    ChosenSensor,
    dim_sensor,
    materialize_selection,
    project_readings,
    select_sensors,
)
from wafertrace.sources.runs import LABEL, RUN_ID, RUN_TIME, sensor_columns


@dataclass(frozen=True)
class JobParams:
    """The job's parameters: by default 12 sensors, missing share below 2%, gaps over
    6 hours, 3×IQR fences, features on the top 4 sensors over 10 runs."""

    n_sensors: int = DEFAULT_SENSOR_COUNT
    max_missing: float = DEFAULT_MAX_MISSING
    gap_threshold_us: int = Q.DEFAULT_GAP_THRESHOLD_US
    fence_factor: float = Q.DEFAULT_FENCE_FACTOR
    n_featured: int = 4
    window: int = 10
    rows_per_bucket: int = S.DEFAULT_ROWS_PER_BUCKET
    num_buckets: int | None = None


@dataclass(frozen=True)
class RunSource:
    """How to read one runs table: its key, time and label columns, and whether
    repeated deliveries of a key must be collapsed."""

    key: tuple[str, ...] = (RUN_ID,)
    time_col: str = RUN_TIME
    label_col: str = LABEL
    dedupe: bool = True
    sensors: tuple[str, ...] | None = None

    def sensor_list(self, runs: DataFrame) -> list[str]:
        if self.sensors is not None:
            return list(self.sensors)
        return sensor_columns(runs, exclude=(*self.key, self.time_col, self.label_col))


FAB_RUNS = RunSource()


def choose_sensors(runs: DataFrame, params: JobParams = JobParams(), source: RunSource = FAB_RUNS) -> tuple[DataFrame, list[ChosenSensor]]:
    """Selection table and the chosen sensors (collected: at most ``n_sensors`` rows)."""
    stats = sensor_stats(runs, source.sensor_list(runs), key=source.key, dedupe=source.dedupe)
    selected = select_sensors(runs, params.n_sensors, params.max_missing, stats=stats)
    return materialize_selection(selected)


def readings_of(runs: DataFrame, chosen: Sequence[ChosenSensor], source: RunSource = FAB_RUNS) -> DataFrame:
    """One row per run: key, timestamp, chosen sensors (NaN as null), raw label."""
    return project_readings(runs, chosen, key=source.key, time_col=source.time_col, label_col=source.label_col, dedupe=source.dedupe)


@dataclass
class PreparedRuns:
    """Readings laid out in range buckets, shared by the quality and fill stages."""

    chosen: list[ChosenSensor]
    selected: DataFrame
    bucketed: DataFrame
    key: tuple[str, ...]

    @property
    def sensors(self) -> list[str]:
        return [c.sensor_id for c in self.chosen]

    @property
    def readings(self) -> DataFrame:
        return self.bucketed.drop(S.BUCKET, S.TU)


def prepare(runs: DataFrame, params: JobParams = JobParams(), source: RunSource = FAB_RUNS) -> PreparedRuns:
    selected, chosen = choose_sensors(runs, params, source)
    readings = readings_of(runs, chosen, source)
    n = params.num_buckets
    if n is None:
        # The raw row count bounds the distinct runs and is cheap to read.
        n = S.bucket_count(runs.count(), params.rows_per_bucket, runs.sparkSession.sparkContext.defaultParallelism)
    bucketed = S.time_buckets(readings, "timestamp", list(source.key), num_buckets=n)
    return PreparedRuns(chosen, selected, bucketed, tuple(source.key))


@dataclass
class QualityFrames:
    duplicates: DataFrame
    nulls: DataFrame
    bounds: DataFrame
    outliers: DataFrame
    gaps: DataFrame
    log: DataFrame


def quality_frames(prep: PreparedRuns, params: JobParams = JobParams()) -> QualityFrames:
    return quality_of_readings(prep.readings, prep.chosen, prep.key, params)


def quality_of_readings(
    readings: DataFrame, chosen: Sequence[ChosenSensor], key: Sequence[str], params: JobParams = JobParams()
) -> QualityFrames:
    """The quality checks on unfilled readings; no time order is needed for them."""
    key = tuple(key)
    sensors = [c.sensor_id for c in chosen]
    dup_key = key[0] if len(key) == 1 else "_k"
    dup_input = readings if len(key) == 1 else readings.withColumn("_k", F.struct(*key))
    duplicates = Q.duplicate_timestamps(dup_input, key=dup_key, time_col="timestamp")
    nulls = Q.null_counts(readings, chosen)
    bounds = Q.iqr_bounds(readings, sensors, params.fence_factor)
    outliers = Q.outlier_counts(readings, sensors, bounds)
    gaps = Q.freshness_gaps(readings, "timestamp", params.gap_threshold_us)
    log = Q.quality_log(duplicates, nulls, outliers, gaps)
    return QualityFrames(duplicates, nulls, bounds, outliers, gaps, log)


def filled_rows(prep: PreparedRuns, method: str = "all", sensors: Sequence[str] | None = None) -> DataFrame:
    """Bucketed rows with ``sensors`` (default: all chosen) filled by ``method``."""
    sensors = list(sensors) if sensors is not None else prep.sensors
    if not sensors:
        return prep.bucketed.join(F.broadcast(S.bucket_offsets(prep.bucketed)), S.BUCKET)
    summary = S.bucket_summary(prep.bucketed, list(prep.key), sensors)
    return S.fill_bucketed(prep.bucketed, summary, list(prep.key), sensors, method)


def fact_columns(key: Sequence[str], sensors: Sequence[str], featured: Sequence[str], window: int) -> list[str]:
    cols = [*key, "timestamp", *sensors, "passed"]
    for s in featured:
        cols += [f"{s}_roll_mean_{window}", f"{s}_rate_of_change"]
    return cols


def fact_rows(prep: PreparedRuns, params: JobParams = JobParams(), method: str = "all") -> DataFrame:
    """The fact table's rows: sensors filled by ``method``, passed flag and rolling features."""
    key, featured = list(prep.key), prep.sensors[: params.n_featured]
    columns = fact_columns(key, prep.sensors, featured, params.window)
    if not featured:
        return filled_rows(prep).withColumn("passed", passed_flag("label")).select(*columns)
    summary = S.bucket_summary(prep.bucketed, key, prep.sensors)
    filled = S.fill_bucketed(prep.bucketed, summary, key, prep.sensors, method).withColumn("passed", passed_flag("label"))
    before = S.rows_before(prep.bucketed, summary, key, featured, params.window - 1, method)
    return S.rolling_features(filled, before, key, featured, params.window).select(*columns)


@dataclass
class EtlOutput:
    prep: PreparedRuns
    fact: DataFrame
    dim: DataFrame
    quality: QualityFrames


def build(runs: DataFrame, params: JobParams = JobParams(), source: RunSource = FAB_RUNS) -> EtlOutput:
    """All three tables as lazy DataFrames (nothing stored)."""
    prep = prepare(runs, params, source)
    total = len(source.sensor_list(runs))
    dim = dim_sensor(prep.selected, params.n_sensors, params.max_missing, total)
    return EtlOutput(prep, fact_rows(prep, params), dim, quality_frames(prep, params))


def training_rows_as_of(runs: DataFrame, relabels: DataFrame, cutoff: dt.datetime, params: JobParams = JobParams()) -> DataFrame:
    """The rows that a failure model could have been trained on at ``cutoff``: nothing later has any part in them.

    Sensors are chosen from the runs before the cutoff, verdicts come from the relabels before
    it, and readings are only filled forward, so no row knows a later one.
    """
    until = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    prep = prepare(runs.where(F.col(RUN_TIME) < until), params)
    judged = apply_verdicts(prep.bucketed, latest_verdicts(relabels.where(F.col("relabeled_at") < until)), "label")
    return fact_rows(replace(prep, bucketed=judged.select(prep.bucketed.columns)), params, "forward")

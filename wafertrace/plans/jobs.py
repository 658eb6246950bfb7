"""Entry points: each job reads the source tables from a folder and returns a DataFrame.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``fab_runs.parquet``, ``run_export_lines.parquet`` and ``run_relabels.parquet``.
Jobs that store tables write them under the session's warehouse folder
(``spark.sql.warehouse.dir``), in a sub-folder named after ``tables_dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafertrace.functions.columns import month_text, passed_flag, rounded_pct
from wafertrace.operators import model as M
from wafertrace.operators import profile as P
from wafertrace.operators import quality as Q
from wafertrace.operators import relabel as R
from wafertrace.operators import sequence as S
from wafertrace.operators import shifts as SH
from wafertrace.operators.selection import encode_outcome, outcome_counts
from wafertrace.plans import analytics as A
from wafertrace.plans import etl as E
from wafertrace.plans import reports as RP
from wafertrace.plans.refresh import refresh_tables
from wafertrace.session import cut_lineage, stored
from wafertrace.sources import exports as X
from wafertrace.sources import tables as T
from wafertrace.sources.model_store import load_model, store_model
from wafertrace.sources.run_store import RunStore
from wafertrace.sources.runs import read_runs
from wafertrace.sources.versions import read_table, replace_table
from wafertrace.streaming import runs_stream as ST
from wafertrace.streaming.exports_stream import ExportStore, load_arrived_exports

RUNS_TABLE = "fab_runs"
EXPORT_LINES_TABLE = "run_export_lines"
RELABELS_TABLE = "run_relabels"

# Time range read by the time-range job, and the train/score split of the classifier.
SCAN_START = dt.datetime(2025, 5, 1)
SCAN_END = dt.datetime(2025, 7, 1)
TRAIN_BEFORE = dt.datetime(2025, 10, 1)
# Months that the kinds of models are compared on.
TEST_MONTHS = (dt.datetime(2025, 10, 1), dt.datetime(2025, 11, 1), dt.datetime(2025, 12, 1))

EXPORT_SOURCE = E.RunSource(key=("file_name", "line_no"), dedupe=False)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def runs_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_runs(spark, os.path.join(tables_dir, f"{RUNS_TABLE}.parquet"))


def output_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Folder for a job's stored tables: under the warehouse, named after the inputs.

    A URI names the same inputs wherever the job starts; only a plain path may depend on that.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    place = tables_dir.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", tables_dir) else os.path.abspath(tables_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:10]
    base = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    return f"{warehouse.rstrip('/')}/wafertrace/{base}-{tag}/{job}"


def distinct_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run: run_id, timestamp, passed."""
    runs = runs_of(spark, tables_dir).select("run_id", "run_time", "pass_fail").dropDuplicates(["run_id"])
    return runs.select("run_id", F.col("run_time").alias("timestamp"), passed_flag("pass_fail").alias("passed"))


# ---------------------------------------------------------------- profiling

def sensor_missing_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.sensor_missing_ratio(runs_of(spark, tables_dir))


def sensor_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.sensor_variance(runs_of(spark, tables_dir))


def sensor_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.sensor_profile(runs_of(spark, tables_dir))


def approx_sensor_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_sensor_percentiles(runs_of(spark, tables_dir))


def all_sensor_outcome_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.all_sensor_outcome_correlation(runs_of(spark, tables_dir))


def select_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    selected, _ = E.choose_sensors(runs_of(spark, tables_dir))
    return selected


def dim_sensor_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = runs_of(spark, tables_dir)
    selected, _ = E.choose_sensors(runs)
    from wafertrace.operators.selection import dim_sensor

    return dim_sensor(selected, total_sensors=len(E.FAB_RUNS.sensor_list(runs)))


def project_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = runs_of(spark, tables_dir)
    _, chosen = E.choose_sensors(runs)
    return E.readings_of(runs, chosen)


def encode_outcome_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = runs_of(spark, tables_dir).select("run_id", F.col("pass_fail").alias("label")).dropDuplicates(["run_id"])
    return encode_outcome(runs)


def outcome_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcome_counts(distinct_outcomes(spark, tables_dir))


# ---------------------------------------------------------------- quality

def _prepared(spark: SparkSession, tables_dir: str) -> E.PreparedRuns:
    return E.prepare(runs_of(spark, tables_dir))


def duplicate_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_timestamps(runs_of(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = runs_of(spark, tables_dir)
    _, chosen = E.choose_sensors(runs)
    return Q.null_counts(E.readings_of(runs, chosen), chosen)


def _readings_and_bounds(spark: SparkSession, tables_dir: str, approximate: bool = False):
    runs = runs_of(spark, tables_dir)
    _, chosen = E.choose_sensors(runs)
    readings = E.readings_of(runs, chosen)
    sensors = [c.sensor_id for c in chosen]
    bounds = Q.iqr_bounds(readings, sensors, approximate=approximate)
    return readings, sensors, bounds


def iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _readings_and_bounds(spark, tables_dir)[2]


def approx_iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _readings_and_bounds(spark, tables_dir, approximate=True)[2]


def outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings, sensors, bounds = _readings_and_bounds(spark, tables_dir)
    return Q.outlier_counts(readings, sensors, bounds)


def outlier_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings, sensors, bounds = _readings_and_bounds(spark, tables_dir)
    return Q.outlier_runs(readings, sensors, bounds)


def outlier_failure_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings, sensors, bounds = _readings_and_bounds(spark, tables_dir)
    return Q.outlier_failure_lift(readings, sensors, bounds)


def monthly_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings, sensors, bounds = _readings_and_bounds(spark, tables_dir)
    return Q.monthly_quality_counts(readings, sensors, bounds)


def freshness_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.freshness_gaps(runs_of(spark, tables_dir).select("run_time"))


def quality_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = runs_of(spark, tables_dir)
    _, chosen = E.choose_sensors(runs)
    # Five checks read the readings: materialise the narrow table once.
    readings = cut_lineage(E.readings_of(runs, chosen))
    return E.quality_of_readings(readings, chosen, ("run_id",)).log


def quality_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quality_by_category(quality_log(spark, tables_dir))


def hot_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.hot_timestamps(runs_of(spark, tables_dir).select("run_id", "run_time"))


def repeated_run_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repeated_run_deliveries(runs_of(spark, tables_dir).select("run_id", "run_time"))


def approx_distinct_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.approx_distinct_timestamps(runs_of(spark, tables_dir).select("run_id", "run_time"))


# ---------------------------------------------------------------- time order

def chronological_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = runs_of(spark, tables_dir).select("run_id", F.col("run_time").alias("timestamp")).dropDuplicates(["run_id"])
    b = S.time_buckets(runs, "timestamp", ["run_id"])
    return S.with_position(b, [S.TU, "run_id"]).select("run_id", "timestamp", "position")


def _filled(spark: SparkSession, tables_dir: str, method: str) -> tuple[DataFrame, list[str]]:
    prep = _prepared(spark, tables_dir)
    return E.filled_rows(prep, method), prep.sensors


def interpolate_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, sensors = _filled(spark, tables_dir, "interpolate")
    return df.select("run_id", "timestamp", *sensors)


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, sensors = _filled(spark, tables_dir, "forward")
    return df.select("run_id", "timestamp", *sensors)


def backward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, sensors = _filled(spark, tables_dir, "backward")
    return df.select("run_id", "timestamp", *sensors)


def fill_missing_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, sensors = _filled(spark, tables_dir, "all")
    return df.select("run_id", "timestamp", *sensors, passed_flag("label").alias("passed"))


def fact(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """The fact rows (not stored) and the chosen sensor ids."""
    prep = _prepared(spark, tables_dir)
    return E.fact_rows(prep), prep.sensors


def filled_runs(spark: SparkSession, tables_dir: str, top: int | None = None) -> tuple[DataFrame, list[str]]:
    """Runs with their outcome and the filled readings of the ``top`` chosen sensors (all if None); no features."""
    prep = _prepared(spark, tables_dir)
    sensors = prep.sensors[:top]
    rows = E.filled_rows(prep, sensors=sensors).withColumn("passed", passed_flag("label"))
    return rows.select("run_id", "timestamp", *sensors, "passed"), sensors


def rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    f, sensors = fact(spark, tables_dir)
    return f.select("run_id", "timestamp", *[c for c in f.columns if c.endswith("_roll_mean_10")])


def rate_of_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    f, sensors = fact(spark, tables_dir)
    return f.select("run_id", "timestamp", *[c for c in f.columns if c.endswith("_rate_of_change")])


# ---------------------------------------------------------------- the batch job and stored tables

def run_etl(spark: SparkSession, runs: DataFrame, root: str, source: E.RunSource = E.FAB_RUNS) -> T.StoredTables:
    """Build and store the three tables, then read them back from storage."""
    out = E.build(runs, source=source)
    T.write_tables(out.fact, out.dim, out.quality.log, root, order=("timestamp", *source.key))
    return T.read_tables(spark, root)


def etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = run_etl(spark, runs_of(spark, tables_dir), output_root(spark, tables_dir, "etl"))
    return tables.fact


def stored_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = run_etl(spark, runs_of(spark, tables_dir), output_root(spark, tables_dir, "etl"))
    return T.stored_table_counts(tables)


def time_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = output_root(spark, tables_dir, "etl")
    run_etl(spark, runs_of(spark, tables_dir), root)
    return T.time_range_scan(spark, root, SCAN_START, SCAN_END)


def sql_analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = run_etl(spark, runs_of(spark, tables_dir), output_root(spark, tables_dir, "etl"))
    return RP.sql_analysis_report(tables.fact, tables.dim, tables.log)


def chart_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = run_etl(spark, runs_of(spark, tables_dir), output_root(spark, tables_dir, "etl"))
    sensors = [r["sensor_id"] for r in tables.dim.select("sensor_id").orderBy("sensor_id").collect()]
    return RP.chart_data_report(tables.fact, tables.log, sensors)


def csv_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.ingest(table(spark, tables_dir, EXPORT_LINES_TABLE))


def export_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.bad_lines(table(spark, tables_dir, EXPORT_LINES_TABLE))


def etl_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch job over the good export lines; the bad ones go to a quarantine table beside the others."""
    lines, root = table(spark, tables_dir, EXPORT_LINES_TABLE), output_root(spark, tables_dir, "etl_exports")
    replace_table(X.bad_lines(lines), f"{root}/quarantine")
    # The parsed runs feed the profile, the projection and the row count: parse once.
    return run_etl(spark, stored(X.ingest(lines)), f"{root}/tables", source=EXPORT_SOURCE).fact


# ---------------------------------------------------------------- reports

def run_over_run_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.run_over_run_change(filled_runs(spark, tables_dir, top=1)[0])


def rolling_average_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.rolling_average_head(filled_runs(spark, tables_dir, top=1)[0])


def monthly_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.monthly_failure_rate(distinct_outcomes(spark, tables_dir))


def rank_failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.rank_failed_runs(filled_runs(spark, tables_dir, top=3)[0])


def rank_failed_runs_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, sensors = filled_runs(spark, tables_dir)
    # The failed runs, a few in a hundred, are read for the cut and for the ranks.
    return RP.rank_failed_runs_per_sensor(stored(runs.where("passed = 0")), sensors)


def sensor_trend_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.sensor_trend_by_outcome(filled_runs(spark, tables_dir, top=1)[0])


def sensor_outcome_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, sensors = filled_runs(spark, tables_dir)
    return RP.sensor_outcome_correlation(runs, sensors)


def failure_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.failure_timeline(distinct_outcomes(spark, tables_dir))


def sensor_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, sensors = filled_runs(spark, tables_dir)
    return A.sensor_correlation_matrix(runs, sensors)


def sensor_monthly_means_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, sensors = filled_runs(spark, tables_dir)
    return A.sensor_monthly_means_by_outcome(runs, sensors)


def failure_rate_by_sensor_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, sensors = filled_runs(spark, tables_dir)
    return A.failure_rate_by_sensor_decile(runs, sensors)


def sensor_drift_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, sensors = filled_runs(spark, tables_dir)
    return A.sensor_drift_trend(stored(runs), sensors)


def sensor_lead_up_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = _prepared(spark, tables_dir)
    outcomes = prep.bucketed.withColumn("passed", passed_flag("label"))
    after = S.values_after(outcomes, list(prep.key), "passed", A.LEAD_UP_RUNS - 1)
    filled = E.filled_rows(prep).withColumn("passed", passed_flag("label"))
    return A.sensor_lead_up_by_outcome(filled, after, list(prep.key), prep.sensors)


def sustained_sensor_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = _prepared(spark, tables_dir)
    return SH.sustained_shifts(E.filled_rows(prep).withColumn("passed", passed_flag("label")), prep.sensors)


def export_sensor_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.distribution_shift(runs_of(spark, tables_dir), X.ingest(table(spark, tables_dir, EXPORT_LINES_TABLE)))


def failure_rate_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.failure_rate_rollup(distinct_outcomes(spark, tables_dir))


def rolling_failure_rate_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rolling_failure_rate_7d(distinct_outcomes(spark, tables_dir))


def production_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.production_sessions(distinct_outcomes(spark, tables_dir))


# ---------------------------------------------------------------- relabels

def relabel_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.relabel_conflicts(table(spark, tables_dir, RELABELS_TABLE), runs_of(spark, tables_dir).select("run_id"))


def relabeled_monthly_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly failure rate after relabels, with the runs that were relabelled and that changed sides."""
    runs = runs_of(spark, tables_dir).select("run_id", "run_time", "pass_fail").dropDuplicates(["run_id"])
    runs = runs.withColumn("before", F.col("pass_fail"))
    now = R.apply_verdicts(runs, R.latest_verdicts(table(spark, tables_dir, RELABELS_TABLE)))
    failed = passed_flag("pass_fail") == 0
    monthly = now.groupBy(month_text("run_time").alias("month")).agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(failed).alias("real_failures"),
        F.count_if(F.col("relabeled_at").isNotNull()).alias("relabeled_runs"),
        F.count_if(passed_flag("pass_fail") != passed_flag("before")).alias("changed_runs"),
    )
    rate = rounded_pct("real_failures", "total_runs").alias("failure_rate_pct")
    return monthly.select("month", "total_runs", "real_failures", rate, "relabeled_runs", "changed_runs").orderBy("month")


def run_outcome_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.outcome_history(table(spark, tables_dir, RELABELS_TABLE), runs_of(spark, tables_dir))


def training_set_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.training_rows_as_of(runs_of(spark, tables_dir), table(spark, tables_dir, RELABELS_TABLE), TRAIN_BEFORE)


RELABEL_RESULT = ("run_id", "pass_fail", "relabeled_at", "relabel_count")


def relabel_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log the relabels as one batch and store the runs with their latest verdicts."""
    store = RunStore(spark, output_root(spark, tables_dir, "relabels"))
    store.append_relabels(table(spark, tables_dir, RELABELS_TABLE), "all")
    return store.update(runs_of(spark, tables_dir)).select(*RELABEL_RESULT)


# ---------------------------------------------------------------- streams

def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    path = os.path.join(tables_dir, f"{name}.parquet")
    return ST.table_stream(spark, path, spark.read.parquet(path).schema)


def _complete_stream(spark: SparkSession, tables_dir: str, job: str, stream: DataFrame) -> DataFrame:
    """Bring a stream's stored result up to date; its checkpoint lies beside the result."""
    root = output_root(spark, tables_dir, job)
    ST.run_until_caught_up(stream, ST.replace_with(f"{root}/result"), f"{root}/checkpoint", "complete")
    return read_table(spark, f"{root}/result")


def stream_monthly_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = ST.monthly_counts(_stream(spark, tables_dir, RUNS_TABLE))
    return ST.monthly_rate(_complete_stream(spark, tables_dir, "stream_monthly_failure_rate", counts))


def stream_hourly_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = ST.hourly_counts(_stream(spark, tables_dir, RUNS_TABLE))
    return _complete_stream(spark, tables_dir, "stream_hourly_run_counts", counts).orderBy("window_start")


def stream_sensor_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = ST.missing_counts(_stream(spark, tables_dir, RUNS_TABLE), E.FAB_RUNS.sensor_list(runs_of(spark, tables_dir)))
    return _complete_stream(spark, tables_dir, "stream_sensor_missing_counts", counts)


def stream_freshness_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    slots = ST.slot_bounds(_stream(spark, tables_dir, RUNS_TABLE))
    return ST.gaps_from_slots(_complete_stream(spark, tables_dir, "stream_freshness_gaps", slots))


def stream_relabel_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relabels stream into the run store's log; then the runs are stored with their latest verdicts."""
    root = output_root(spark, tables_dir, "stream_relabels")
    store = RunStore(spark, root)
    stream = ST.relabel_updates(_stream(spark, tables_dir, RELABELS_TABLE))
    ST.run_until_caught_up(stream, lambda batch, number: store.append_relabels(batch, str(number)), f"{root}/checkpoint", "append")
    return store.update(runs_of(spark, tables_dir)).select(*RELABEL_RESULT)


def export_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export files that have arrived, each once; one ledger row per file."""
    root = output_root(spark, tables_dir, "export_incremental_load")
    return load_arrived_exports(_stream(spark, tables_dir, EXPORT_LINES_TABLE), root, f"{root}/checkpoint")


def fact_refresh_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the batch job's tables, load the export files that have arrived, and renew the tables with their runs."""
    runs, root = runs_of(spark, tables_dir), output_root(spark, tables_dir, "fact_refresh")
    run_etl(spark, runs, f"{root}/tables")
    load_arrived_exports(_stream(spark, tables_dir, EXPORT_LINES_TABLE), root, f"{root}/checkpoint")
    return refresh_tables(runs, ExportStore(spark, root).exported_runs(), f"{root}/tables").fact


# ---------------------------------------------------------------- classifier

def failure_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Training reads the rows many times.
    f = stored(fact(spark, tables_dir)[0])
    return M.score_runs(M.train_failure_model(f, TRAIN_BEFORE), f, TRAIN_BEFORE)


def failure_classifier_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reliability of the classifier's probabilities on the runs that it scores."""
    f = stored(fact(spark, tables_dir)[0])
    scored = M.score_runs(M.train_failure_model(f, TRAIN_BEFORE), f, TRAIN_BEFORE, key=("run_id", "passed"))
    return A.score_calibration(scored)


def failure_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features ranked by |standardised coefficient| of the failure classifier."""
    f = stored(fact(spark, tables_dir)[0])
    ranked = M.feature_importance(M.train_failure_model(f, TRAIN_BEFORE))
    rows = [(name, float(abs(c)), float(c), i + 1) for i, (name, c) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, coefficient double, rank int")


def failure_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kind of model on each test month, trained on the runs before that month."""
    return M.compare_models(stored(fact(spark, tables_dir)[0]), TEST_MONTHS)


def score_exported_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the run history, store the model, and score the exported runs with what was stored."""
    root = output_root(spark, tables_dir, "failure_model")
    prep = _prepared(spark, tables_dir)
    history = E.filled_rows(prep).select("timestamp", *prep.sensors, passed_flag("label").alias("passed"))
    store_model(M.train_failure_model(stored(history), None), {c.sensor_id: c.source_column for c in prep.chosen}, spark, root)
    model = load_model(spark, root)
    return model.score(X.ingest(table(spark, tables_dir, EXPORT_LINES_TABLE)), ["file_name", "line_no"])

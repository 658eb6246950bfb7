"""Every job that DuckDB SQL can state is compared with that SQL on real tables."""

from __future__ import annotations

import pytest

from tests.duck import run_sql
from tests.frames import assert_same_rows, spark_rows
from wafertrace.plans import job_sql as Q
from wafertrace.plans import jobs as J

CASES = [
    ("sensor_missing_ratio", J.sensor_missing_ratio, Q.SENSOR_MISSING_RATIO_SQL, ["sensor"]),
    ("sensor_variance", J.sensor_variance, Q.SENSOR_VARIANCE_SQL, ["sensor"]),
    ("sensor_profile", J.sensor_profile, Q.SENSOR_PROFILE_SQL, ["sensor"]),
    ("all_sensor_outcome_correlation", J.all_sensor_outcome_correlation, Q.ALL_SENSOR_OUTCOME_CORRELATION_SQL, ["sensor"]),
    ("select_sensors", J.select_sensors, Q.SELECT_SENSORS_SQL, ["rank"]),
    ("project_readings", J.project_readings, Q.PROJECT_READINGS_SQL, ["run_id"]),
    ("encode_outcome", J.encode_outcome_job, Q.ENCODE_OUTCOME_SQL, ["run_id"]),
    ("outcome_counts", J.outcome_counts_job, Q.OUTCOME_COUNTS_SQL, None),
    ("duplicate_timestamps", J.duplicate_timestamps, Q.DUPLICATE_TIMESTAMPS_SQL, None),
    ("null_counts", J.null_counts, Q.NULL_COUNTS_SQL, ["sensor"]),
    ("iqr_bounds", J.iqr_bounds, Q.IQR_BOUNDS_SQL, ["sensor"]),
    ("outlier_counts", J.outlier_counts, Q.OUTLIER_COUNTS_SQL, ["sensor"]),
    ("outlier_runs", J.outlier_runs, Q.OUTLIER_RUNS_SQL, ["run_id", "sensor"]),
    ("outlier_failure_lift", J.outlier_failure_lift, Q.OUTLIER_FAILURE_LIFT_SQL, ["sensor"]),
    ("freshness_gaps", J.freshness_gaps, Q.FRESHNESS_GAPS_SQL, None),
    ("quality_by_category", J.quality_by_category, Q.QUALITY_BY_CATEGORY_SQL, ["category"]),
    ("monthly_quality_counts", J.monthly_quality_counts, Q.MONTHLY_QUALITY_COUNTS_SQL, ["month"]),
    ("hot_timestamps", J.hot_timestamps, Q.HOT_TIMESTAMPS_SQL, ["run_time"]),
    ("repeated_run_deliveries", J.repeated_run_deliveries, Q.REPEATED_RUN_DELIVERIES_SQL, ["run_id"]),
    ("chronological_order", J.chronological_order, Q.CHRONOLOGICAL_ORDER_SQL, ["run_id"]),
    ("interpolate_time", J.interpolate_time, Q.INTERPOLATE_TIME_SQL, ["run_id"]),
    ("forward_fill", J.forward_fill, Q.FORWARD_FILL_SQL, ["run_id"]),
    ("backward_fill", J.backward_fill, Q.BACKWARD_FILL_SQL, ["run_id"]),
    ("fill_missing_readings", J.fill_missing_readings, Q.FILL_MISSING_READINGS_SQL, ["run_id"]),
    ("rolling_mean", J.rolling_mean, Q.ROLLING_MEAN_SQL, ["run_id"]),
    ("rate_of_change", J.rate_of_change, Q.RATE_OF_CHANGE_SQL, ["run_id"]),
    ("etl_run", J.etl_run, Q.ETL_RUN_SQL, ["run_id"]),
    ("time_range_scan", J.time_range_scan, Q.TIME_RANGE_SCAN_SQL, ["run_id"]),
    ("run_over_run_change", J.run_over_run_change, Q.RUN_OVER_RUN_CHANGE_SQL, ["run_id"]),
    ("rolling_average_head", J.rolling_average_head, Q.ROLLING_AVERAGE_HEAD_SQL, ["run_id"]),
    ("monthly_failure_rate", J.monthly_failure_rate, Q.MONTHLY_FAILURE_RATE_SQL, ["month"]),
    ("rank_failed_runs", J.rank_failed_runs, Q.RANK_FAILED_RUNS_SQL, ["run_id"]),
    ("rank_failed_runs_per_sensor", J.rank_failed_runs_per_sensor, Q.RANK_FAILED_RUNS_PER_SENSOR_SQL, ["sensor", "run_id"]),
    ("sensor_trend_by_outcome", J.sensor_trend_by_outcome, Q.SENSOR_TREND_BY_OUTCOME_SQL, ["run_id"]),
    ("sensor_outcome_correlation", J.sensor_outcome_correlation, Q.SENSOR_OUTCOME_CORRELATION_SQL, ["sensor"]),
    ("failure_timeline", J.failure_timeline, Q.FAILURE_TIMELINE_SQL, ["month_end"]),
    ("sensor_correlation_matrix", J.sensor_correlation_matrix, Q.SENSOR_CORRELATION_MATRIX_SQL, ["sensor_a", "sensor_b"]),
    ("sensor_monthly_means_by_outcome", J.sensor_monthly_means_by_outcome, Q.SENSOR_MONTHLY_MEANS_BY_OUTCOME_SQL, ["month", "sensor", "outcome"]),
    ("failure_rate_by_sensor_decile", J.failure_rate_by_sensor_decile, Q.FAILURE_RATE_BY_SENSOR_DECILE_SQL, ["sensor", "decile"]),
    ("sustained_sensor_shifts", J.sustained_sensor_shifts, Q.SUSTAINED_SENSOR_SHIFTS_SQL, ["sensor", "first_run_id"]),
    ("export_sensor_shift", J.export_sensor_shift, Q.EXPORT_SENSOR_SHIFT_SQL, ["sensor"]),
    ("failure_rate_rollup", J.failure_rate_rollup, Q.FAILURE_RATE_ROLLUP_SQL, ["year", "month", "day"]),
    ("rolling_failure_rate_7d", J.rolling_failure_rate_7d, Q.ROLLING_FAILURE_RATE_7D_SQL, ["day"]),
    ("production_sessions", J.production_sessions, Q.PRODUCTION_SESSIONS_SQL, ["session"]),
    ("relabel_upsert", J.relabel_upsert, Q.RELABEL_UPSERT_SQL, ["run_id"]),
    ("relabel_conflicts", J.relabel_conflicts, Q.RELABEL_CONFLICTS_SQL, ["run_id"]),
    ("relabeled_monthly_failure_rate", J.relabeled_monthly_failure_rate, Q.RELABELED_MONTHLY_FAILURE_RATE_SQL, ["month"]),
    ("stream_monthly_failure_rate", J.stream_monthly_failure_rate, Q.MONTHLY_FAILURE_RATE_SQL, ["month"]),
    ("stream_hourly_run_counts", J.stream_hourly_run_counts, Q.STREAM_HOURLY_RUN_COUNTS_SQL, ["window_start"]),
    ("stream_sensor_missing_counts", J.stream_sensor_missing_counts, Q.STREAM_SENSOR_MISSING_COUNTS_SQL, ["sensor"]),
    ("stream_freshness_gaps", J.stream_freshness_gaps, Q.STREAM_FRESHNESS_GAPS_SQL, ["gap_start"]),
    ("stream_relabel_upsert", J.stream_relabel_upsert, Q.RELABEL_UPSERT_SQL, ["run_id"]),
    ("export_bad_lines", J.export_bad_lines, Q.EXPORT_BAD_LINES_SQL, ["file_name", "line_no"]),
    ("export_incremental_load", J.export_incremental_load, Q.EXPORT_INCREMENTAL_LOAD_SQL, ["file_name"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql, key):
    actual = spark_rows(job(spark, sf001))
    expected = run_sql(sf001, sql)
    assert_same_rows(actual, expected, key, rel=1e-9, abs_=1e-9)


@pytest.fixture(scope="session")
def odd_dir():
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


# Jobs whose rules hinge on repeated rows, repeated keys and missing values.
ODD_NAMES = {
    "sensor_variance", "select_sensors", "duplicate_timestamps", "null_counts", "outlier_counts",
    "freshness_gaps", "hot_timestamps", "repeated_run_deliveries", "fill_missing_readings", "etl_run",
    "monthly_failure_rate", "production_sessions", "relabel_upsert", "relabel_conflicts", "export_bad_lines",
    "sustained_sensor_shifts", "export_sensor_shift",
}
ODD_CASES = [c for c in CASES if c[0] in ODD_NAMES]


@pytest.mark.parametrize("name,job,sql,key", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_job_matches_sql_on_odd_tables(spark, odd_dir, name, job, sql, key):
    actual = spark_rows(job(spark, odd_dir))
    expected = run_sql(odd_dir, sql)
    assert_same_rows(actual, expected, key, rel=1e-9, abs_=1e-9)

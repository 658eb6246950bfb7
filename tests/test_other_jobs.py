"""Jobs without an exact SQL statement: approximate answers, the classifier, stored tables."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest

from tests.duck import run_sql
from tests.frames import spark_rows
from wafertrace.plans import job_sql as Q
from wafertrace.plans import jobs as J


def _rank_ok(sorted_vals, value, target_rank, n):
    """Some occurrence of ``value`` (1-based rank) lies within 0.01 n + 1 of the target."""
    lo = int(np.searchsorted(sorted_vals, value, side="left")) + 1
    hi = int(np.searchsorted(sorted_vals, value, side="right"))
    slack = 0.01 * n + 1
    return lo <= hi and not (hi < target_rank - slack or lo > target_rank + slack)


def test_approx_percentiles_respect_rank_bound(spark, sf001):
    got = spark_rows(J.approx_sensor_percentiles(spark, sf001))
    long = run_sql(sf001, "WITH r AS (SELECT DISTINCT ON (run_id) * FROM fab_runs) "
                   "SELECT sensor, value FROM r UNPIVOT (value FOR sensor IN (COLUMNS('^s[0-9]+$'))) WHERE isfinite(value)")
    by_sensor = {s: np.sort(np.array(g["value"].tolist(), dtype=float)) for s, g in long.groupby("sensor")}
    assert set(got["sensor"]) == set(by_sensor)
    for sensor, g in got.groupby("sensor"):
        vals = by_sensor[sensor]
        ordered = g.sort_values("percentile")
        assert list(ordered["value"]) == sorted(ordered["value"])
        for p, v in zip(ordered["percentile"], ordered["value"]):
            assert _rank_ok(vals, v, p * len(vals) / 100.0, len(vals)), (sensor, p, v)


def test_approx_iqr_bounds_respect_rank_bound(spark, sf001):
    got = spark_rows(J.approx_iqr_bounds(spark, sf001)).set_index("sensor")
    readings = spark_rows(J.project_readings(spark, sf001))
    for sensor, row in got.iterrows():
        vals = np.sort(readings[sensor].dropna().astype(float).values)
        n = len(vals)
        assert _rank_ok(vals, row["q1"], 0.25 * n, n) and _rank_ok(vals, row["q3"], 0.75 * n, n)
        assert row["lo"] == row["q1"] - 3 * (row["q3"] - row["q1"])
        assert row["hi"] == row["q3"] + 3 * (row["q3"] - row["q1"])


def test_approx_distinct_times_within_five_percent(spark, sf001):
    got = {r["month"]: r for r in J.approx_distinct_timestamps(spark, sf001).collect()}
    exact = run_sql(sf001, "SELECT strftime(run_time, '%Y-%m') AS month, count(DISTINCT run_time) AS t, count(DISTINCT run_id) AS r "
                           "FROM fab_runs GROUP BY ROLLUP (1)")
    for _, e in exact.iterrows():
        g = got[e["month"]]
        assert abs(g["distinct_times_estimate"] - e["t"]) <= 0.05 * e["t"]
        assert g["runs"] == e["r"]


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_failure_classifier_scores_later_runs(spark, sf001):
    scored = {r["run_id"]: r["fail_probability"] for r in J.failure_classifier(spark, sf001).collect()}
    truth = run_sql(sf001, "SELECT DISTINCT ON (run_id) run_id, run_time, CASE WHEN pass_fail = -1 THEN 0 ELSE 1 END AS y FROM fab_runs")
    later = truth[pd.to_datetime(truth["run_time"]) >= pd.Timestamp("2025-10-01")]
    assert set(scored) == set(later["run_id"])
    assert all(0.0 <= p <= 1.0 for p in scored.values())
    labels = [int(y) for y in later["y"]]
    if sum(labels) >= 30 and len(labels) - sum(labels) >= 30:
        assert _auc([scored[k] for k in later["run_id"]], labels) >= 0.65


def test_feature_importance_ranks_all_features(spark, sf001):
    rows = J.failure_feature_importance(spark, sf001).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(r["importance"] == abs(r["coefficient"]) for r in rows)
    assert {r["feature"] for r in rows} >= {"sensor_01", "sensor_01_roll_mean_10", "sensor_04_rate_of_change"}


def test_quality_log_rows_and_gap_text(spark, sf001):
    log = spark_rows(J.quality_log(spark, sf001))
    assert list(log.columns) == ["check", "severity", "count", "action"]
    assert list(log["check"]) == sorted(log["check"])
    assert set(log["severity"]) == {"warning"} and (log["count"] > 0).all()
    gaps = run_sql(sf001, Q.FRESHNESS_GAPS_SQL).iloc[0]
    row = log[log["check"] == "freshness_gaps"].iloc[0]
    assert row["count"] == gaps["gap_count"]
    us = int(gaps["longest_gap_us"])
    secs = us // 1_000_000
    text = f"{secs // 86400} days {secs % 86400 // 3600:02d}:{secs % 3600 // 60:02d}:{secs % 60:02d}"
    assert text in row["action"]


def test_dim_sensor_listing(spark, sf001):
    rows = J.dim_sensor_listing(spark, sf001).collect()
    chosen = run_sql(sf001, Q.SELECT_SENSORS_SQL).sort_values("rank")
    assert [r["sensor_id"] for r in rows] == list(chosen["sensor_id"])
    assert [r["source_column"] for r in rows] == list(chosen["source_column"])
    assert len({r["selection_rule"] for r in rows}) == 1 and "2%" in rows[0]["selection_rule"]
    assert len({r["note"] for r in rows}) == 1 and "anonymous" in rows[0]["note"]


def test_stored_tables_round_trip(spark, sf001):
    counts = {r["table_name"]: r["row_count"] for r in J.stored_table_counts(spark, sf001).collect()}
    runs = run_sql(sf001, "SELECT count(DISTINCT run_id) AS n FROM fab_runs").iloc[0]["n"]
    assert counts["fact_process_readings"] == runs
    assert counts["dim_sensor"] == 12
    assert counts["data_quality_log"] == J.quality_log(spark, sf001).count()
    fact = spark.table("fact_process_readings")
    assert dict(fact.dtypes)["timestamp"] == "timestamp_ntz"


def test_sql_report_and_chart_data(spark, sf001):
    report = spark_rows(J.sql_analysis_report(spark, sf001))
    assert set(report["query"]) == {"sensor_list", "run_over_run_change", "rolling_mean", "monthly_failure_rate", "ranked_failures", "quality_log"}
    monthly = [json.loads(r) for r in report[report["query"] == "monthly_failure_rate"]["row"]]
    expected = run_sql(sf001, Q.MONTHLY_FAILURE_RATE_SQL)
    assert [m["failure_rate_pct"] for m in monthly] == [pytest.approx(x) for x in expected["failure_rate_pct"]]
    chart = spark_rows(J.chart_data_report(spark, sf001))
    assert set(chart["chart"]) == {"sensor_trend_by_outcome", "sensor_outcome_correlation", "failure_timeline", "quality_by_category"}


def test_export_etl_keeps_valid_readings_and_fills_the_rest(spark, sf001):
    fact = spark_rows(J.etl_from_exports(spark, sf001))
    runs = spark_rows(J.csv_export_ingest(spark, sf001))
    assert len(fact) == len(runs)
    keys = set(zip(fact["file_name"], fact["line_no"]))
    assert keys == set(zip(runs["file_name"], runs["line_no"]))
    sensors = [c for c in fact.columns if c.startswith("sensor_") and c[-2:].isdigit()]
    assert sensors and all(fact[s].notna().all() for s in sensors)
    assert all(not math.isnan(v) for v in fact["sensor_01"])

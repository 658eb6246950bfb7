"""Hand-worked small tables, one per boundary rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wafertrace.functions import membership
from wafertrace.functions.columns import passed_flag
from wafertrace.operators import quality as Q
from wafertrace.operators import sequence as S
from wafertrace.operators.profile import sensor_stats
from wafertrace.operators.quantiles import exact_quantiles
from wafertrace.operators.selection import select_sensors
from wafertrace.plans import analytics as A
from wafertrace.plans import jobs as J
from wafertrace.sources import exports as X

T0 = dt.datetime(2024, 1, 1)


def test_export_cells_and_missing_tokens(spark):
    lines = [
        ("f1.csv", 1, "Time,0,1,Pass/Fail"),
        ("f1.csv", 2, "2024-01-01 00:00:00,1.5,NA,-1"),
        ("f1.csv", 3, "2024-01-01 01:00:00,,2,1"),
        ("f1.csv", 4, "2024-01-01T02:00:00,NaN, 3 ,\r"),
        ("f1.csv", 5, "2024-01-01 03:00:00,inf,err,"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    rows = X.ingest(df).orderBy("line_no").collect()
    assert [r["s0"] for r in rows] == [1.5, None, None, float("inf")]
    assert [r["s1"] for r in rows] == [None, 2.0, 3.0, None]
    assert [r["pass_fail"] for r in rows] == [-1, 1, None, None]
    assert rows[2]["run_time"] == dt.datetime(2024, 1, 1, 2, 0, 0)


def test_export_bad_lines_and_skipped_lines(spark):
    lines = [
        ("a.csv", 1, "Time,0,Pass/Fail"),
        ("a.csv", 2, "2024-01-01 00:00:00,1,-1"),
        ("a.csv", 3, "2024-01-01 00:00:01,2"),  # truncated
        ("a.csv", 4, "01/02/2024 10:00,3,1"),  # day-first time
        ("a.csv", 5, ",4,1"),  # no time
        ("a.csv", 6, ""),  # blank
        ("a.csv", 7, "Time,0,Pass/Fail\r"),  # header repeated by a concatenated export
        ("a.csv", 8, "2024-02-30 00:00:00,5,1"),  # no such day
        ("a.csv", 9, "2024-01-01 00:00:02,x,y"),  # bad cells never make a line bad
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    bad = {(r["line_no"], r["reason"]) for r in X.bad_lines(df).collect()}
    assert bad == {(3, "field_count"), (4, "bad_time"), (5, "bad_time"), (8, "bad_time")}
    good = [r["line_no"] for r in X.ingest(df).orderBy("line_no").collect()]
    assert good == [2, 9]
    counts = X.line_counts(df).collect()[0]
    assert (counts["rows_loaded"], counts["rows_quarantined"]) == (2, 4)


@pytest.mark.parametrize("bits", [64, 1 << 26])
def test_files_with_another_header_are_read_by_their_own(spark, monkeypatch, bits):
    """Also when the bitmap is so small that ordinary files share the bits of others."""
    monkeypatch.setattr(membership, "BITS", bits)
    lines = [(f"usual{i}.csv", n, text) for i in range(90) for n, text in ((1, "Time,0,1,Pass/Fail"), (2, f"2024-01-01 00:00:00,{i},5,-1"))]
    lines += [("turned.csv", 1, "Pass/Fail,1,Time,0,7\r"), ("turned.csv", 2, "1,8,2024-01-01 00:00:00,9,3"), ("turned.csv", 3, "2024-01-01 00:00:00,1,5,-1")]
    lines += [("headless.csv", 2, "2024-01-01 00:00:00,1,5,-1")]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string").repartition(3)
    found = {r.file_name: (r.s0, r.s1, r.s7, r.pass_fail) for r in X.ingest(df).collect()}
    assert found == {f"usual{i}.csv": (i, 5, None, -1) for i in range(90)} | {"turned.csv": (9, 8, 3, 1)}
    assert [tuple(r)[:3] for r in X.bad_lines(df).collect()] == [("turned.csv", 3, "field_count")]
    assert X.ingest(df.limit(0)).count() == 0


def test_selection_rule(spark):
    rows = []
    for i in range(100):
        rows.append((i, T0, float(i), None if i == 0 else 10.0 * i, None if i < 2 else 100.0 * i, 5.0, None, float(i), -1))
    schema = "run_id long, run_time timestamp_ntz, s0 double, s1 double, s2 double, s3 double, s4 double, s5 double, pass_fail int"
    runs = spark.createDataFrame(rows, schema)
    chosen = select_sensors(runs, stats=sensor_stats(runs)).orderBy("rank").collect()
    assert [r["source_column"] for r in chosen] == ["s1", "s0", "s5"]
    assert [r["sensor_id"] for r in chosen] == ["sensor_01", "sensor_02", "sensor_03"]


def test_passed_flag(spark):
    df = spark.createDataFrame([(-1,), (1,), (None,)], "label int")
    assert [r[0] for r in df.select(passed_flag("label")).collect()] == [1, 0, 0]


def test_duplicates_and_gaps(spark):
    times = [T0, T0, T0, T0 + dt.timedelta(hours=6), T0 + dt.timedelta(hours=12, seconds=1),
             dt.datetime(2024, 1, 29, 13, 2, 4)]
    runs = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "run_id long, run_time timestamp_ntz")
    d = Q.duplicate_timestamps(runs).collect()[0]
    assert d["duplicate_timestamps"] == 2
    g = Q.freshness_gaps(runs).collect()[0]
    assert g["gap_count"] == 2
    longest = dt.timedelta(days=28, hours=1, minutes=2, seconds=3)
    assert g["longest_gap_us"] == int(longest.total_seconds()) * 1_000_000
    text = spark.createDataFrame([(g["longest_gap_us"],)], "us long").select(Q.duration_text("us")).collect()[0][0]
    assert text == "28 days 01:02:03"


@pytest.mark.parametrize("in_order", [100_000, 0])
def test_quartiles_and_fences(spark, monkeypatch, in_order):
    monkeypatch.setattr(exact_quantiles, "__defaults__", (in_order,))
    readings = spark.createDataFrame(
        [(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None])], "run_id long, sensor_01 double"
    )
    b = Q.iqr_bounds(readings, ["sensor_01"]).collect()[0]
    assert (b["q1"], b["q3"], b["lo"], b["hi"]) == (1.75, 4.75, -7.25, 13.75)
    assert Q.outlier_counts(readings, ["sensor_01"], Q.iqr_bounds(readings, ["sensor_01"])).collect()[0][1] == 0


@pytest.mark.parametrize(
    "values,expected",
    [([0, 1, 2, 3, 4, 5, 6, 7, 18], 0), ([0, 1, 2, 3, 4, 5, 6, 7, 18.5], 1), ([5, 5, 5, 5, 6], 1)],
)
def test_outlier_fences_are_strict(spark, values, expected):
    readings = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "run_id long, sensor_01 double")
    bounds = Q.iqr_bounds(readings, ["sensor_01"])
    assert Q.outlier_counts(readings, ["sensor_01"], bounds).collect()[0]["outlier_count"] == expected


def test_clean_data_gives_empty_log_with_schema(spark):
    rows = [(i, T0 + dt.timedelta(hours=i), float(i + 1)) for i in range(5)]
    readings = spark.createDataFrame(rows, "run_id long, timestamp timestamp_ntz, sensor_01 double")
    from wafertrace.operators.selection import ChosenSensor

    chosen = [ChosenSensor(1, "sensor_01", "s0")]
    bounds = Q.iqr_bounds(readings, ["sensor_01"])
    log = Q.quality_log(
        Q.duplicate_timestamps(readings, time_col="timestamp"),
        Q.null_counts(readings, chosen),
        Q.outlier_counts(readings, ["sensor_01"], bounds),
        Q.freshness_gaps(readings, "timestamp"),
    )
    assert log.columns == ["check", "severity", "count", "action"]
    assert log.count() == 0


def _ordered_frame(spark, values, times=None):
    times = times if times is not None else list(range(len(values)))
    rows = [(i, T0 + dt.timedelta(seconds=t), None if v is None else float(v)) for i, (t, v) in enumerate(zip(times, values))]
    return spark.createDataFrame(rows, "run_id long, timestamp timestamp_ntz, x double")


@pytest.mark.parametrize("buckets", [1, 3, 5])
def test_rolling_mean_and_change(spark, buckets):
    df = _ordered_frame(spark, list(range(1, 13)))
    b = S.time_buckets(df, "timestamp", ["run_id"], num_buckets=buckets)
    summary = S.bucket_summary(b, ["run_id"], ["x"])
    filled = S.fill_bucketed(b, summary, ["run_id"], ["x"], "all")
    rows = S.rolling_features(filled, S.rows_before(b, summary, ["run_id"], ["x"], 9), ["run_id"], ["x"], 10).orderBy("run_id").collect()
    assert [r["x_roll_mean_10"] for r in rows] == [1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5, 5.5, 6.5, 7.5]
    assert [r["x_rate_of_change"] for r in rows] == [None] + [1.0] * 11


@pytest.mark.parametrize("buckets", [1, 2, 4, 11])
def test_fill_rules_worked_example(spark, buckets):
    times = [0, 1, 2, 5, 6, 6, 6, 7, 8, 8, 20]
    values = [None, 10, None, 50, None, 60, 70, None, 90, 100, None]
    df = _ordered_frame(spark, values, times)
    b = S.time_buckets(df, "timestamp", ["run_id"], num_buckets=buckets)
    summary = S.bucket_summary(b, ["run_id"], ["x"])

    def filled(method):
        return [r["x"] for r in S.fill_bucketed(b, summary, ["run_id"], ["x"], method).orderBy("run_id").collect()]

    assert filled("interpolate") == [None, 10, 20, 50, 70, 60, 70, 80, 90, 100, 100]
    assert filled("forward") == [None, 10, 10, 50, 50, 60, 70, 70, 90, 100, 100]
    assert filled("backward") == [10, 10, 50, 50, 60, 60, 70, 90, 90, 100, None]
    assert filled("all") == [10, 10, 20, 50, 70, 60, 70, 80, 90, 100, 100]


def test_fill_of_all_null_sensor_and_single_row(spark):
    df = _ordered_frame(spark, [None, None, None])
    b = S.time_buckets(df, "timestamp", ["run_id"], num_buckets=2)
    out = S.fill_bucketed(b, S.bucket_summary(b, ["run_id"], ["x"]), ["run_id"], ["x"], "all").collect()
    assert [r["x"] for r in out] == [None, None, None]
    one = _ordered_frame(spark, [None])
    b1 = S.time_buckets(one, "timestamp", ["run_id"], num_buckets=1)
    assert S.fill_bucketed(b1, S.bucket_summary(b1, ["run_id"], ["x"]), ["run_id"], ["x"], "all").collect()[0]["x"] is None


def _months_frame(spark):
    rows = [(i, dt.datetime(2024, 1, 1 + i % 28, 10), 0 if i == 0 else 1) for i in range(32)]
    rows += [(100, dt.datetime(2024, 3, 3), 1), (101, dt.datetime(2024, 3, 4), 1)]
    return spark.createDataFrame(rows, "run_id long, timestamp timestamp_ntz, passed int")


def test_quality_by_category(spark):
    log = spark.createDataFrame(
        [("null_sensor_01", 2), ("null_sensor_02", 3), ("freshness_gaps", 1), ("9x", 7)], "check string, count long"
    )
    assert [(r["category"], r["count"]) for r in Q.quality_by_category(log).collect()] == [("freshness", 1), ("null", 5)]


def test_sessions_split_at_long_gaps(spark):
    times = [T0, T0 + dt.timedelta(hours=6), T0 + dt.timedelta(hours=12, seconds=1), T0 + dt.timedelta(hours=13)]
    runs = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(times)], "run_id long, timestamp timestamp_ntz, passed int")
    rows = A.production_sessions(runs).collect()
    assert [(r["session"], r["runs"], r["failures"]) for r in rows] == [(1, 2, 1), (2, 2, 1)]
    assert rows[1]["start_time"] == times[2]


def test_rolling_seven_days_counts_calendar_days(spark):
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 8, 9)]
    runs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(days)], "run_id long, timestamp timestamp_ntz, passed int")
    rows = A.rolling_failure_rate_7d(runs).collect()
    assert [r["runs_7d"] for r in rows] == [1, 2, 2, 2]


def test_null_counts_include_zero(spark):
    from wafertrace.operators.selection import ChosenSensor

    readings = spark.createDataFrame([(1, None, 1.0), (2, 2.0, 2.0)], "run_id long, sensor_01 double, sensor_02 double")
    chosen = [ChosenSensor(1, "sensor_01", "s3"), ChosenSensor(2, "sensor_02", "s7")]
    got = {(r["sensor"], r["source_column"], r["null_count"]) for r in Q.null_counts(readings, chosen).collect()}
    assert got == {("sensor_01", "s3", 1), ("sensor_02", "s7", 0)}


def test_fill_of_empty_input(spark):
    empty = spark.createDataFrame([], "run_id long, timestamp timestamp_ntz, x double")
    b = S.time_buckets(empty, "timestamp", ["run_id"], num_buckets=1)
    out = S.fill_bucketed(b, S.bucket_summary(b, ["run_id"], ["x"]), ["run_id"], ["x"], "all")
    assert out.count() == 0
    assert out.where(F.col("x").isNotNull()).count() == 0


def test_csv_files_read_with_spark_reader(spark, scratch_dir):
    import os

    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w") as fh:
        fh.write("Time,0,1,Pass/Fail\n")
        fh.write("2024-01-01 00:00:00,1.5,NA,-1\n")
        fh.write("2024-01-01 01:00:00,,2,1\n")
        fh.write("2024-01-01 02:00:00,NaN,3,\n")
        fh.write("2024-01-01 03:00:00,4\n")
        fh.write("31/01/2024 10:00,5,6,1\n")
    runs, bad = X.read_runs_csv(spark, path)
    rows = runs.orderBy("run_time").collect()
    assert [r["s0"] for r in rows] == [1.5, None, None]
    assert [r["s1"] for r in rows] == [None, 2.0, 3.0]
    assert [r["pass_fail"] for r in rows] == [-1, 1, None]
    assert sorted(r["reason"] for r in bad.collect()) == ["bad_time", "field_count"]


@pytest.mark.parametrize("qualifying", [0, 1, 3])
def test_the_batch_job_works_with_few_qualifying_sensors(spark, scratch_dir, qualifying):
    """Only sensors with a variance qualify; the stored tables have as many columns as there are."""
    start = dt.datetime(2025, 1, 1)
    rows = [
        (i, start + dt.timedelta(hours=i // 2 * 7), *(float(i * s % 11) if s < qualifying + 1 else 5.0 for s in (1, 2, 3)), -1 if i % 4 else 1)
        for i in range(40)
    ]
    runs = spark.createDataFrame(rows, "run_id long, run_time timestamp_ntz, s1 double, s2 double, s3 double, pass_fail int")
    tables = J.run_etl(spark, runs, scratch_dir)
    sensors = [f"sensor_{i + 1:02d}" for i in range(qualifying)]
    features = [f"{s}_{f}" for s in sensors for f in ("roll_mean_10", "rate_of_change")]
    assert tables.fact.columns == ["run_id", "timestamp", *sensors, "passed", *features]
    assert tables.fact.count() == 40 and tables.dim.count() == qualifying
    assert tables.log.count() >= 2  # repeated times and gaps are found without any sensor
    method_counts = [J.E.filled_rows(J.E.prepare(runs), m).count() for m in ("interpolate", "forward", "backward")]
    assert method_counts == [40, 40, 40]


def test_drift_weighs_months_equally_and_counts_empty_ones(spark):
    means = {1: [9.0, 11.0], 2: [12.0], 4: [18.0, 17.0, 19.0]}
    rows = [(dt.datetime(2025, m, d + 1), v, 3.0) for m, values in means.items() for d, v in enumerate(values)]
    runs = spark.createDataFrame(rows, "timestamp timestamp_ntz, sensor_01 double, sensor_02 double")
    found = {r["sensor"]: r for r in A.sensor_drift_trend(runs, ["sensor_01", "sensor_02"]).collect()}
    assert found["sensor_01"]["months"] == 3 and found["sensor_01"]["is_drifting"]
    assert found["sensor_01"]["slope_per_month"] == pytest.approx(2.714286, abs=1e-6)
    assert found["sensor_02"]["relative_slope"] is None and not found["sensor_02"]["is_drifting"]
    january = A.sensor_drift_trend(runs.where("month(timestamp) = 1"), ["sensor_01"]).first()
    assert january["slope_per_month"] is None


def test_calibration_deciles_split_ties_by_time_and_run(spark):
    start = dt.datetime(2025, 11, 1)
    rows = [(i, start + dt.timedelta(hours=i % 5), i // 10 / 10, i % 3 and 1) for i in range(37)]
    scored = spark.createDataFrame(rows, "run_id long, timestamp timestamp_ntz, fail_probability double, passed int")
    order = sorted(rows, key=lambda r: (r[2], r[1], r[0]))
    want = {}
    for position, (_, _, chance, passed) in enumerate(order):
        runs, failures, chances = want.setdefault(10 * position // 37 + 1, [0, 0, []])
        want[10 * position // 37 + 1] = [runs + 1, failures + (passed == 0), [*chances, chance]]
    for r in A.score_calibration(scored).collect():
        runs, failures, chances = want.pop(r["decile"])
        assert (r["runs"], r["failures"], r["min_probability"], r["max_probability"]) == (runs, failures, min(chances), max(chances))
        assert r["failure_rate"] == failures / runs
    assert not want

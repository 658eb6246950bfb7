"""Physical plans: pruning, pushdown, no Python UDFs, no un-partitioned windows on rows."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from wafertrace.functions import membership
from wafertrace.plans import etl as E
from wafertrace.plans import jobs as J
from wafertrace.sources import exports as X
from wafertrace.sources import tables as T
from wafertrace.sources.runs import distinct_runs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_narrow_jobs_read_only_their_columns(spark, sf001):
    plan = executed(J.monthly_failure_rate(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    assert all("s0:" not in s for s in schemas)
    assert any("run_id" in s and "pass_fail" in s for s in schemas)


@pytest.mark.parametrize("job", [J.sensor_profile, J.sensor_missing_ratio, J.sensor_variance, J.all_sensor_outcome_correlation])
def test_the_wide_table_is_read_once(spark, sf001, job):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", executed(job(spark, sf001)))
    assert sum("s0:" in s for s in schemas) == 1, schemas


def test_lines_of_ordinary_files_are_not_shuffled(spark, sf001):
    lines = J.table(spark, sf001, J.EXPORT_LINES_TABLE)
    plan = executed(X.ingest(lines))
    assert "Exchange" not in plan and "Join" not in plan


def test_fact_plan_has_no_python_and_partitioned_windows(spark, sf001):
    prep = E.prepare(J.runs_of(spark, sf001))
    plan = executed(E.fact_rows(prep))
    assert not any(node in plan for node in PYTHON_NODES)
    windows = re.findall(r"windowspecdefinition\(([^,]*)", plan)
    assert windows
    # Every row-level window is partitioned by the range bucket.
    assert all("_bucket" in w for w in windows), windows


def test_time_range_read_prunes_months_and_pushes_time_filter(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    out = E.build(J.runs_of(spark, sf001))
    T.write_tables(out.fact, out.dim, out.quality.log, root, order=("timestamp", "run_id"))
    scan = T.time_range_scan(spark, root, dt.datetime(2025, 5, 1), dt.datetime(2025, 7, 1))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan.split("PartitionFilters")[1][:300]
    assert "PushedFilters" in plan and "timestamp" in plan.split("PushedFilters")[1][:300]
    stored = T.read_tables(spark, root).fact.where("timestamp >= '2025-05-01' AND timestamp < '2025-07-01'")
    assert scan.count() == stored.count()
    dtypes = dict(scan.dtypes)
    assert dtypes["timestamp"] == "timestamp_ntz"


@pytest.mark.parametrize("bits", [64, 1 << 26])
def test_wide_runs_are_deduplicated_by_one_plan(spark, monkeypatch, bits):
    """Also when the bitmap is so small that single runs share the repeated ids' bits."""
    monkeypatch.setattr(membership, "BITS", bits)
    wide = spark.range(500).select(F.col("id").alias("run_id"), *[(F.col("id") * i).alias(f"s{i}") for i in range(40)])
    runs = wide.unionByName(wide.where("run_id % 7 = 0")).unionByName(wide.where("run_id = 7"))
    found = distinct_runs(runs)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wide.collect()))
    assert "BroadcastHashJoin" in executed(found)

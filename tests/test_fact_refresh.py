"""Renewing the stored tables with exported runs, against a direct reading of the rules."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from tests.test_ordered_properties import brute_force
from wafertrace.plans import etl as E
from wafertrace.plans import jobs as J
from wafertrace.plans.refresh import refresh_tables
from wafertrace.sources import tables as T

T0 = dt.datetime(2025, 3, 1)
SENSORS = "s0 double, s1 double, pass_fail int"


@pytest.mark.parametrize("buckets", [1, 4])
def test_exported_runs_join_the_order_of_all_runs(spark, scratch_dir, buckets):
    rnd = random.Random(buckets)

    def run(*key):
        reading = None if rnd.random() < 0.3 else float(rnd.randint(0, 99))
        return (*key, T0 + dt.timedelta(hours=rnd.randint(0, 12)), reading, rnd.gauss(0, 1), rnd.choice([-1, 1, None]))

    old = [run(i) for i in range(30)]
    new = [run(f"f{i % 3}", i) for i in range(25)] + [("f9", 1, T0, float("inf"), 0.0, 1)]
    runs = spark.createDataFrame([*old, old[3]], f"run_id long, run_time timestamp_ntz, {SENSORS}")
    exported = spark.createDataFrame(new, f"file_name string, line_no int, run_time timestamp_ntz, {SENSORS}")
    params = E.JobParams(max_missing=0.9, num_buckets=buckets, window=4, n_featured=1)
    root = os.path.join(scratch_dir, "tables")
    out = E.build(runs, params)
    T.write_tables(out.fact, out.dim, out.quality.log, root)

    rows = [(r[1], (False, r[0], "", 0), r[2], r[4]) for r in old]
    rows += [(r[2], (True, 0, r[0], r[1]), None if r[3] == float("inf") else r[3], r[5]) for r in new]
    rows.sort(key=lambda r: r[:2])
    filled = brute_force([int((r[0] - T0).total_seconds() * 1e6) for r in rows], [r[1] for r in rows], [r[2] for r in rows])[3]
    for parts in (exported, exported.repartition(3)):
        stored = refresh_tables(runs, parts, root, params)
        found = {(r.file_name is not None, r.run_id or 0, r.file_name or "", r.line_no or 0): r for r in stored.fact.collect()}
        assert found.keys() == {r[1] for r in rows} and stored.fact.count() == len(rows)
        for i, (_, key, _, label) in enumerate(rows):
            got, window = found[key], filled[max(0, i - 3) : i + 1]
            assert got.sensor_01 == pytest.approx(filled[i]) and got.passed == int(label == -1)
            assert got.sensor_01_roll_mean_4 == pytest.approx(sum(window) / len(window))
            assert got.sensor_01_rate_of_change == (pytest.approx(filled[i] - filled[i - 1]) if i else None)
        nulls = [r for r in stored.log.collect() if "null" in str(r).lower() or "missing" in str(r).lower()]
        assert any(sum(r[2] is None for r in rows) in tuple(r) for r in nulls)
    assert refresh_tables(runs, None, root, params).fact.count() == len(old)


def test_a_rerun_loads_no_file_twice(spark, sf0001):
    first, again = (J.fact_refresh_from_exports(spark, sf0001) for _ in range(2))
    runs, lines = J.distinct_outcomes(spark, sf0001).count(), J.csv_export_ingest(spark, sf0001).count()
    assert first.count() == again.count() == runs + lines
    assert first.exceptAll(again).isEmpty()
    assert first.where("run_id is null").count() == lines > 0

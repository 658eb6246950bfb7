"""Outcomes as they were known at a date, against direct readings of the rules."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wafertrace.operators import relabel as R
from wafertrace.operators.profile import sensor_stats
from wafertrace.operators.selection import select_sensors
from wafertrace.plans import etl as E
from wafertrace.sources.run_store import RELABEL_SCHEMA

RUNS_SCHEMA = "run_id long, run_time timestamp_ntz, s0 double, s1 double, pass_fail int"
DAY = dt.datetime(2025, 3, 1)


def at(hours: int) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def test_each_run_keeps_its_outcomes(spark):
    runs = spark.createDataFrame([(1, DAY, 1.0, 1.0, -1), (2, DAY, 1.0, 1.0, None), (2, DAY, 1.0, 1.0, None), (3, DAY, 1.0, 1.0, 1)], RUNS_SCHEMA)
    # Made-up corrections.
    given = [(1, 1, 1), (1, 1, 2), (1, -1, 3), (2, -1, 5), (2, 1, 5), (2, None, 6), (9, 1, 1), (3, 1, 4), (1, 1, 1)]
    relabels = spark.createDataFrame([(run, verdict, at(hour), "lab", None) for run, verdict, hour in given], RELABEL_SCHEMA)
    assert sorted(map(tuple, R.outcome_history(relabels, runs).collect())) == [
        (1, 1, -1, None, at(1)), (1, 2, 1, at(1), at(3)), (1, 3, -1, at(3), None),
        (2, 1, None, None, at(5)), (2, 2, 1, at(5), None),
        (3, 1, 1, None, None),
    ]


@pytest.mark.parametrize("buckets", [1, 4])
def test_training_rows_know_nothing_of_later_runs(spark, buckets):
    rnd = random.Random(buckets)
    rows = [(i, at(rnd.randint(0, 40)), None if rnd.random() < 0.3 else float(rnd.randint(0, 99)), rnd.gauss(0, 1), rnd.choice([-1, 1, None])) for i in range(50)]
    relabels = [(i, rnd.choice([-1, 1]), at(rnd.randint(0, 60)), "lab", None) for i in range(0, 50, 3)]
    cutoff = at(30)
    params = E.JobParams(max_missing=0.9, num_buckets=buckets, window=4, n_featured=1)
    runs, changes = spark.createDataFrame([*rows, rows[0]], RUNS_SCHEMA), spark.createDataFrame(relabels, RELABEL_SCHEMA)
    found = {r.run_id: r for r in E.training_rows_as_of(runs, changes, cutoff, params).collect()}
    known = sorted((r for r in rows if r[1] < cutoff), key=lambda r: (r[1], r[0]))
    assert found.keys() == {r[0] for r in known}
    chosen = [r.source_column for r in select_sensors(runs, stats=sensor_stats(runs.where(F.col("run_time") < cutoff)), max_missing=0.9).orderBy("rank").collect()]
    assert chosen == ["s0", "s1"]
    last, filled = None, []
    for run in known:
        last = last if run[2] is None else run[2]
        window = [v for v in [*filled[-3:], last] if v is not None]
        verdict = next((v for i, v, when, *_ in relabels if i == run[0] and when < cutoff), run[4])
        change = None if not filled or filled[-1] is None or last is None else last - filled[-1]
        got = found[run[0]]
        assert (got.sensor_01, got.passed, got.sensor_01_rate_of_change) == (last, int(verdict == -1), change)
        assert got.sensor_01_roll_mean_4 == (pytest.approx(sum(window) / len(window)) if window else None)
        filled.append(last)

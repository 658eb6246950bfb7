"""Shifts of sensors against direct readings of the rules."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics

import pytest

from wafertrace.functions.columns import passed_flag
from wafertrace.operators import sequence as S
from wafertrace.operators import shifts as SH

T0 = dt.datetime(2025, 6, 1)
NAN, INF = float("nan"), float("inf")


def shifts(spark, values, buckets):
    """Series of the runs 0, 1, ... with these readings, and what they should be."""
    runs = [(i, T0 + dt.timedelta(hours=i // 3), v, -1 if i % 4 else 1) for i, v in enumerate(values)]
    df = spark.createDataFrame(runs, "run_id long, timestamp timestamp_ntz, sensor_01 double, label int")
    bucketed = S.time_buckets(df, "timestamp", ["run_id"], num_buckets=buckets)
    filled = S.fill_bucketed(bucketed, S.bucket_summary(bucketed, ["run_id"], ["sensor_01"]), ["run_id"], ["sensor_01"])
    found = SH.sustained_shifts(filled.withColumn("passed", passed_flag("label")), ["sensor_01"]).collect()
    centre, want = statistics.median(values), []
    for side, group in itertools.groupby(runs, key=lambda r: (r[2] > centre) - (r[2] < centre)):
        series = list(group)
        if side and len(series) >= 8:
            name = "above" if side > 0 else "below"
            want.append(("sensor_01", series[0][0], name, series[0][1], series[-1][1], len(series), sum(r[3] == 1 for r in series)))
    return sorted(map(tuple, found)), want


@pytest.mark.parametrize("buckets", [1, 3, 9])
def test_series_on_one_side_cross_buckets(spark, buckets):
    found, want = shifts(spark, [9.0] * 8 + [5.0] + [1.0] * 8, buckets)
    assert found == want and [r[5] for r in found] == [8, 8]
    rnd = random.Random(buckets)
    steps = [float(level + rnd.randint(0, 2)) for level in (0, 4, 2, 1, 5) for _ in range(rnd.randint(5, 30))]
    found, want = shifts(spark, steps, buckets)
    assert found == want and want


def test_no_sensors_give_no_series(spark):
    df = spark.createDataFrame([(1, T0, 1)], "run_id long, timestamp timestamp_ntz, passed int")
    bucketed = S.time_buckets(df, "timestamp", ["run_id"], num_buckets=1)
    assert SH.sustained_shifts(bucketed.join(S.bucket_offsets(bucketed), S.BUCKET), []).count() == 0


@pytest.mark.parametrize("buckets", [1, 5])
def test_distance_between_history_and_exports(spark, buckets):
    old = [(1, 1.0, NAN, 7.0), (2, 2.0, None, 7.0), (3, 3.0, INF, 7.0), (4, 4.0, None, 7.0), (4, 4.0, None, 7.0), (4, 4.0, None, 7.0)]
    history = spark.createDataFrame(old, "run_id long, s0 double, s1 double, s2 double")
    new = spark.createDataFrame([(3.0, 1.0), (4.0, 2.0), (5.0, -INF)], "s0 double, s1 double")
    found = {r.sensor: tuple(r)[1:] for r in SH.distribution_shift(history, new, buckets).collect()}
    assert found == {"s0": (4, 3, 0.5, False), "s1": (0, 2, None, False), "s2": (4, 0, None, False)}

    rnd = random.Random(buckets)
    a, b = [rnd.randint(0, 20) / 2 for _ in range(80)], [rnd.randint(8, 30) / 2 for _ in range(50)]
    history = spark.createDataFrame([(i, v) for i, v in enumerate(a)], "run_id long, s0 double")
    row = SH.distribution_shift(history, spark.createDataFrame([(v,) for v in b], "s0 double"), buckets).first()
    want = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)
    assert row.distance == pytest.approx(want) and row.is_shifted == (want > 1.628 * (1 / 80 + 1 / 50) ** 0.5)
    assert SH.distribution_shift(history.limit(0), history.limit(0), buckets).collect()[0].history_readings == 0

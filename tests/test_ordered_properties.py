"""Bucketed time-ordered operators against a brute-force version of their rules.

Random small tables with repeated times, long runs of missing readings and
empty stretches are filled with several bucket counts; the results must not
depend on the bucket count and must equal a direct Python reading of the rules.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from wafertrace.operators import quantiles as QN
from wafertrace.operators import sequence as S

T0 = dt.datetime(2025, 3, 1)


def brute_force(times, ids, values):
    """Fill rules applied directly: returns (interpolate, forward, backward, all, roll, rate)."""
    order = sorted(range(len(times)), key=lambda i: (times[i], ids[i]))
    t = [times[i] for i in order]
    v = [values[i] for i in order]
    n = len(v)
    valid = [i for i in range(n) if v[i] is not None]

    def interp(k, lead_first):
        if v[k] is not None:
            return v[k]
        if not valid or valid[0] > k:
            return v[valid[0]] if (valid and lead_first) else None
        at_t = [i for i in valid if t[i] == t[k]]
        if at_t:
            return v[at_t[-1]]
        before = [i for i in valid if t[i] < t[k]]
        after = [i for i in valid if t[i] > t[k]]
        p = before[-1]
        if not after:
            return v[p]
        q = after[0]
        return v[p] + (v[q] - v[p]) * (t[k] - t[p]) / (t[q] - t[p])

    res_interp = [interp(k, False) for k in range(n)]
    res_all = [interp(k, True) for k in range(n)]
    fwd, last = [], None
    for k in range(n):
        last = v[k] if v[k] is not None else last
        fwd.append(v[k] if v[k] is not None else last)
    bwd, nxt = [None] * n, None
    for k in range(n - 1, -1, -1):
        nxt = v[k] if v[k] is not None else nxt
        bwd[k] = v[k] if v[k] is not None else nxt
    roll, rate = [], []
    for k in range(n):
        w = [x for x in res_all[max(0, k - 2): k + 1] if x is not None]
        roll.append(sum(w) / len(w) if w else None)
        prev = res_all[k - 1] if k > 0 else None
        rate.append(None if (k == 0 or prev is None or res_all[k] is None) else res_all[k] - prev)
    back = {order[k]: k for k in range(n)}

    def in_input_order(arr):
        return [arr[back[i]] for i in range(n)]

    return tuple(in_input_order(a) for a in (res_interp, fwd, bwd, res_all, roll, rate))


def _case(seed):
    rnd = random.Random(seed)
    n = rnd.randint(1, 40)
    hot = rnd.randint(0, 20)
    times = [hot if rnd.random() < 0.3 else rnd.randint(0, 60) for _ in range(n)]
    ids = rnd.sample(range(1000), n)
    values = [None if rnd.random() < 0.4 else float(rnd.randint(-50, 50)) for _ in range(n)]
    return times, ids, values


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@pytest.mark.parametrize("seed", range(8))
def test_fills_match_rules_for_any_bucket_count(spark, seed):
    times, ids, values = _case(seed)
    rows = [(ids[i], T0 + dt.timedelta(seconds=times[i]), values[i]) for i in range(len(ids))]
    df = spark.createDataFrame(rows, "run_id long, timestamp timestamp_ntz, x double")
    expected = dict(zip(("interpolate", "forward", "backward", "all"), brute_force(times, ids, values)[:4]))
    exp_roll, exp_rate = brute_force(times, ids, values)[4:]
    for buckets in (1, 2, 5):
        b = S.time_buckets(df, "timestamp", ["run_id"], num_buckets=buckets)
        summary = S.bucket_summary(b, ["run_id"], ["x"])
        for method, exp in expected.items():
            got = {r["run_id"]: r["x"] for r in S.fill_bucketed(b, summary, ["run_id"], ["x"], method).collect()}
            want = dict(zip(ids, exp))
            assert all(_close(got[k], want[k]) for k in ids), (method, buckets, got, want)
        filled = S.fill_bucketed(b, summary, ["run_id"], ["x"], "all")
        feats = {r["run_id"]: r for r in S.rolling_features(filled, S.rows_before(b, summary, ["run_id"], ["x"], 2), ["run_id"], ["x"], 3).collect()}
        assert all(_close(feats[k]["x_roll_mean_3"], w) for k, w in zip(ids, exp_roll))
        assert all(_close(feats[k]["x_rate_of_change"], w) for k, w in zip(ids, exp_rate))
        pos = {r["run_id"]: r["position"] for r in S.with_position(b, [S.TU, "run_id"]).collect()}
        ranked = sorted(range(len(ids)), key=lambda i: (times[i], ids[i]))
        assert all(pos[ids[i]] == k for k, i in enumerate(ranked))


@pytest.mark.parametrize("seed", range(3))
def test_fills_with_composite_text_key(spark, seed):
    times, ids, values = _case(100 + seed)
    keys = [(f"file_{i % 3}.csv", i // 3) for i in ids]
    rows = [(keys[i][0], keys[i][1], T0 + dt.timedelta(seconds=times[i]), values[i]) for i in range(len(ids))]
    df = spark.createDataFrame(rows, "file_name string, line_no long, timestamp timestamp_ntz, x double")
    expected = brute_force(times, keys, values)[3]
    for buckets in (1, 4):
        b = S.time_buckets(df, "timestamp", ["file_name", "line_no"], num_buckets=buckets)
        summary = S.bucket_summary(b, ["file_name", "line_no"], ["x"])
        got = {(r["file_name"], r["line_no"]): r["x"] for r in S.fill_bucketed(b, summary, ["file_name", "line_no"], ["x"], "all").collect()}
        assert all(_close(got[k], w) for k, w in zip(keys, expected)), (buckets, got)


def test_hot_timestamp_is_split_across_buckets(spark):
    # A third of the rows share one time: range buckets must still split them.
    rows = [(i, T0 if i % 3 == 0 else T0 + dt.timedelta(seconds=i), float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "run_id long, timestamp timestamp_ntz, x double")
    b = S.time_buckets(df, "timestamp", ["run_id"], num_buckets=6)
    per_bucket = [r["count"] for r in b.groupBy(S.BUCKET).count().collect()]
    assert max(per_bucket) < 100
    hot_buckets = b.where(S.TU + " = " + str(int((T0 - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000))).select(S.BUCKET).distinct().count()
    assert hot_buckets >= 2


@pytest.mark.parametrize(("seed", "in_order"), [(0, 100_000), (1, 5), (2, 1), (3, 0)])
def test_exact_quantiles_equal_linear_percentiles(spark, monkeypatch, seed, in_order):
    """Also where ranges are split until every rank falls on a pivot, and where half of the values are equal."""
    monkeypatch.setattr(QN, "PIVOT_ACCURACY", 10)
    monkeypatch.setattr(QN, "PIVOT_DISTANCE", 0.1)
    rnd = random.Random(seed)
    groups = {g: [rnd.choice([7.0, float(rnd.randint(-5, 5)), rnd.random()]) for _ in range(n)] for g, n in (("a", 1), ("b", 2), ("c", 60), ("d", 301))}
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]] + [("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    probs = (0.0, 0.25, 0.5, 0.75, 1.0)
    found = {r["g"]: r for r in QN.exact_quantiles(df, "g", "v", probs, values_in_order=in_order).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g]["n"] == len(values)
        for p in probs:
            assert found[g][QN.quantile_column(p)] == pytest.approx(float(np.percentile(values, p * 100)), abs=1e-12)

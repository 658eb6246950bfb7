"""The failure models, their judgement and the lead-up to failures, against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import statistics

import pytest

from wafertrace.operators import model as M
from wafertrace.operators import sequence as S
from wafertrace.plans import analytics as A
from wafertrace.plans import jobs as J
from wafertrace.sources.model_store import load_model, store_model

T0 = dt.datetime(2025, 9, 1)


def test_area_under_roc_counts_pairs(spark):
    rnd = random.Random(6)
    rows = [(g, i, rnd.randint(0, 4) / 4, float(rnd.random() < 0.3)) for g in "ab" for i in range(40)]
    rows += [("c", 1, 0.5, 1.0), ("c", 2, 0.7, 1.0)]
    found = {r.g: r for r in M.area_under_roc(spark.createDataFrame(rows, "g string, run_id long, score double, label double"), ["g"]).collect()}
    for g in "ab":
        bad, good = ([s for h, _, s, label in rows if h == g and label == wanted] for wanted in (1, 0))
        pairs = [(b > p) + (b == p) / 2 for b in bad for p in good]
        assert (found[g].runs, found[g].failures, found[g].auc) == (40, len(bad), pytest.approx(statistics.mean(pairs)))
    assert (found["c"].runs, found["c"].failures, found["c"].auc) == (2, 2, None)


def history(spark):
    """Runs over four months whose failures have higher readings."""
    rnd = random.Random(7)
    rows = [(i, T0 + dt.timedelta(hours=7 * i), rnd.gauss(3.0 * (i % 9 == 0), 1), rnd.gauss(0, 1), int(i % 9 > 0)) for i in range(400)]
    return spark.createDataFrame(rows, "run_id long, timestamp timestamp_ntz, sensor_01 double, sensor_02 double, passed int")


def test_models_are_compared_on_later_months(spark):
    fact = history(spark)
    found = M.compare_models(fact, [dt.datetime(2025, 9, 1), dt.datetime(2025, 11, 1), dt.datetime(2026, 3, 1)]).collect()
    assert {(r.model, r.month) for r in found} == {(k, m) for k in (M.LOGISTIC, M.FOREST) for m in ("2025-09", "2025-11")}
    assert all(r.auc == 0.5 for r in found if r.month == "2025-09")  # nothing came before it
    assert all(r.auc > 0.9 for r in found if r.month == "2025-11")
    means = {r.model: r.mean_auc for r in found}
    assert {r.model for r in found if r.is_best} == {k for k, v in means.items() if v == max(means.values())}


def test_a_stored_model_scores_each_run_by_itself(spark, scratch_dir):
    root = os.path.join(scratch_dir, "model")
    store_model(M.train_failure_model(history(spark), None), {"sensor_01": "s7", "sensor_02": "s3"}, spark, root)
    rows = [(1, T0, 4.0, 0.0, -1), (2, T0, 0.0, 0.0, 1), (3, T0, None, math.inf, None), (4, T0, math.nan, None, 1), (5, None, -math.inf, 1e300, 1)]
    runs = spark.createDataFrame(rows, "line_no long, run_time timestamp_ntz, s7 double, s3 double, pass_fail int")
    model = load_model(spark, root)
    scores = {r.line_no: r.fail_probability for r in model.score(runs, ["line_no"]).collect()}
    assert scores[1] > 0.8 > 0.4 > scores[2] and scores[3] == scores[4]
    assert all(0 <= s <= 1 for s in scores.values())
    alone = model.score(runs.where("line_no = 1").drop("s3"), ["line_no"]).first()
    assert alone.fail_probability == pytest.approx(scores[1], abs=0.05)  # a sensor that is not exported counts as usual
    with pytest.raises(FileNotFoundError):
        load_model(spark, os.path.join(scratch_dir, "none"))


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_lead_up_reaches_across_buckets(spark, buckets):
    rnd = random.Random(buckets)
    rows = [(i, T0 + dt.timedelta(seconds=rnd.randint(0, 20)), float(rnd.randint(0, 9)), int(rnd.random() < 0.7)) for i in range(30)]
    df = spark.createDataFrame(rows, "run_id long, timestamp timestamp_ntz, x double, passed int")
    b = S.time_buckets(df, "timestamp", ["run_id"], num_buckets=buckets)
    filled = S.fill_bucketed(b, S.bucket_summary(b, ["run_id"], ["x"]), ["run_id"], ["x"])
    found = A.sensor_lead_up_by_outcome(filled, S.values_after(b, ["run_id"], "passed", 9), ["run_id"], ["x"])
    ordered, want = sorted(rows, key=lambda r: (r[1], r[0])), {}
    for at, run in enumerate(ordered):
        for back in range(min(10, at + 1)):
            want.setdefault(("x", "Passed" if run[3] else "Failed", back), []).append(ordered[at - back][2])
    got = {(r.sensor, r.outcome, r.runs_before): (r.runs, r["mean"], r.stddev) for r in found.collect()}
    assert got.keys() == want.keys()
    for k, values in want.items():
        deviation = statistics.stdev(values) if len(values) > 1 else None
        assert got[k] == (len(values), pytest.approx(statistics.mean(values)), deviation if deviation is None else pytest.approx(deviation))


def test_a_uri_names_the_same_store_from_any_folder(spark, scratch_dir, monkeypatch):
    first = J.output_root(spark, "hdfs://nn/data/fab", "etl")
    monkeypatch.chdir(scratch_dir)
    assert J.output_root(spark, "hdfs://nn/data/fab/", "etl") == first != J.output_root(spark, "hdfs://other/data/fab", "etl")

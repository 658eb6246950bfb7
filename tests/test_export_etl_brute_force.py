"""The ETL over export lines against a direct pandas reading of its rules."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from tests.frames import spark_rows
from tests.test_ordered_properties import brute_force
from wafertrace.plans import jobs as J


def _choose(runs: pd.DataFrame) -> list[str]:
    sensors = [c for c in runs.columns if c.startswith("s") and c[1:].isdigit()]
    picked = []
    for s in sensors:
        x = pd.to_numeric(runs[s], errors="coerce").astype(float)
        missing = x.isna().mean()
        present = x.dropna()
        var = present.var(ddof=1) if len(present) > 1 else float("nan")
        if missing < 0.02 and np.isfinite(var) and var > 0:
            picked.append((var, int(s[1:]), s))
    picked.sort(key=lambda p: (-float(f"{p[0]:.12g}"), p[1]))
    return [p[2] for p in picked[:12]]


def test_export_etl_matches_rules(spark, sf001):
    runs = spark_rows(J.csv_export_ingest(spark, sf001))
    fact = spark_rows(J.etl_from_exports(spark, sf001))
    chosen = _choose(runs)
    keys = list(zip(runs["file_name"], runs["line_no"]))
    times = [pd.Timestamp(t).value // 1000 for t in runs["run_time"]]
    got = {(r["file_name"], r["line_no"]): r for _, r in fact.iterrows()}
    assert set(got) == set(keys)
    for rank, source in enumerate(chosen, start=1):
        values = [None if (v is None or (isinstance(v, float) and math.isnan(v))) else float(v) for v in runs[source]]
        filled = brute_force(times, keys, values)[3]
        sid = f"sensor_{rank:02d}"
        for k, want in zip(keys, filled):
            have = got[k][sid]
            assert (have is None and want is None) or math.isclose(have, want, rel_tol=1e-9, abs_tol=1e-9), (sid, k, have, want)
    passed = {k: (1 if p == -1 else 0) for k, p in zip(keys, runs["pass_fail"])}
    assert all(got[k]["passed"] == passed[k] for k in keys)

"""The graph search against a comparison with every vector."""

from __future__ import annotations

import math

import numpy as np
import pytest

from wafertrace.llm import nearest_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, id int, shard string"


def rows_of(points: np.ndarray, first: int = 0) -> list[tuple]:
    return [(first + i, p.tolist(), i, "own column") for i, p in enumerate(points.astype(np.float32))]


def takes_part(vector: list | None) -> bool:
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector) and any(vector)


def all_ranked(rows: list[tuple], queries: list[tuple], nearest: int) -> dict[int, list[tuple]]:
    """The nearest of each query by inner product: (id, score), larger scores first, then smaller ids."""
    candidates = {(r[0], tuple(r[1])) for r in rows if takes_part(r[1])}
    found = {}
    for query, vector, *_ in queries:
        if takes_part(vector):
            scores = [(-sum(a * b for a, b in zip(vector, v)), i) for i, v in candidates if i != query and len(v) == len(vector)]
            found[query] = [(i, -s) for s, i in sorted(scores)[:nearest]]
    return found


def by_query(df) -> dict[int, list[tuple]]:
    found: dict[int, list[tuple]] = {}
    for row in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(found[row.query_id])
    return found


def test_small_tables_with_odd_vectors_give_exact_results(spark):
    # Whole numbers: every sum is exact, so ties are real ties.
    points = np.random.default_rng(3).integers(-3, 4, (60, 6))
    rows = rows_of(points) + rows_of(np.tile(points[:1], (40, 1)), 100) + rows_of(points[5:6] * 2, 200)
    rows += [(300, None, 0, ""), (301, [], 0, ""), (302, [0.0] * 6, 0, ""), (303, [1.0, None] * 3, 0, "")]
    rows += [(304, [math.nan] * 6, 0, ""), (305, [math.inf] * 6, 0, ""), (306, [1.0, 2.0], 0, ""), (307, [2.0, 1.0], 0, ""), rows[7]]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert by_query(nv.nearest_vectors(vectors, vectors)) == all_ranked(rows, rows, 20)


@pytest.mark.parametrize("hot", [0, 400])
def test_recall_over_several_shards_and_blocks(spark, monkeypatch, hot):
    monkeypatch.setattr(nv, "SHARD_VECTORS", 700)
    monkeypatch.setattr(nv, "BLOCK_QUERIES", 60)
    random = np.random.default_rng(4)
    points = random.normal(size=(2000, 32)) * random.uniform(0.8, 1.2, (2000, 1))
    points[:hot] = points[0] + random.normal(size=(hot, 32)) / 50  # near copies of one vector
    rows = rows_of(points)
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = by_query(nv.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")))
    want = all_ranked(rows, rows[::20], 20)
    assert found.keys() == want.keys()
    recall = np.mean([len(dict(found[q]).keys() & dict(want[q]).keys()) / 20 for q in want])
    assert recall >= 0.9
    scores = {(q, i): s for q, near in found.items() for i, s in near}
    exact = {(q, i): float(np.dot(np.float64(rows[q][1]), np.float64(rows[i][1]))) for q, i in scores}
    assert scores == pytest.approx(exact, rel=1e-12)


def test_empty_tables_give_no_rows(spark):
    vectors = spark.createDataFrame(rows_of(np.eye(3)), SCHEMA)
    assert nv.nearest_vectors(vectors, vectors.limit(0)).count() == 0
    assert nv.nearest_vectors(vectors.limit(0), vectors).count() == 0
    assert by_query(nv.nearest_vectors(vectors.limit(1), vectors.limit(1))) == {}

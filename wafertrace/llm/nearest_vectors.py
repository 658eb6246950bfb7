"""Approximate nearest neighbours by inner product: robust-pruned directed graphs over shards.

Equal vectors are indexed once, with their smallest ids.  The distinct vectors are dealt
into shards of bounded size, and one task builds each shard's graph:

* vectors are added in batches; a greedy search of the graph so far proposes neighbours;
* relaxed distance pruning keeps a proposed neighbour unless one already kept is much closer
  to it, so the few edges of a vector lead in different directions;
* every edge is also added backwards, and lists that grow too long are pruned again.

The query vectors are a stated set.  They go in blocks of bounded size to every shard, where
a beam search follows the graph, and the best of all shards are each query's result.

The largest inner product is the nearest vector once every vector gets one more component
that makes all lengths of a shard equal (0 for queries), so one graph serves any lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wafertrace.llm.shared import read_table, stored

#: Neighbours returned for each query.
NEAREST = 20
#: Distinct vectors in a shard, and queries in a block, at most about so many.
SHARD_VECTORS, BLOCK_QUERIES = 16_384, 4096
#: Edges kept for each vector when its list is pruned, and the edges that make a list full.
EDGES, FULL = 32, 48
#: A neighbour is pruned if a kept one is closer to it than the vector itself by this factor.
RELAXED = 1.2
#: Vectors that a search holds while the graph is built and while it is queried, and how many it follows at once.
BUILD_BEAM, QUERY_BEAM, FOLLOWED = 48, 96, 4
#: Searches that run side by side.
TOGETHER = 512


def beam_search(vectors: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """[query, beam]: the nearest vectors that a walk from ``start`` finds, unordered; -1 fills short rows.

    Every step follows the edges of the nearest vectors not yet followed.  ``vectors`` and
    ``queries`` have equal lengths among themselves, so a larger inner product is nearer.
    """
    n = len(queries)
    seen = np.zeros((n, len(vectors)), bool)
    seen[:, start] = True
    ids = np.full((n, beam), -1)
    near = np.full((n, beam), -np.inf)
    ids[:, 0], near[:, 0] = start, queries @ vectors[start]
    open_ = np.zeros((n, beam), bool)
    open_[:, 0] = True
    follow = min(FOLLOWED, beam)
    while len(active := np.flatnonzero(open_.any(axis=1))):
        waiting = np.where(open_[active], near[active], -np.inf)
        places = np.argpartition(-waiting, follow - 1, axis=1)[:, :follow]
        chosen = np.take_along_axis(open_[active], places, axis=1)
        open_[active[:, None], places] = False
        found = np.where(chosen[:, :, None], graph[ids[active[:, None], places]], -1)
        for part in range(follow):  # a vector that two lists name counts once
            edge = found[:, part]
            new = (edge >= 0) & ~seen[active[:, None], edge]
            at, to = np.nonzero(new)
            seen[active[at], edge[at, to]] = True
            edge[~new] = -1
        found = found.reshape(len(active), -1)
        closeness = np.einsum("ijk,ik->ij", vectors[found], queries[active])
        closeness[found < 0] = -np.inf
        all_ids = np.concatenate([ids[active], found], axis=1)
        all_near = np.concatenate([near[active], closeness], axis=1)
        all_open = np.concatenate([open_[active], found >= 0], axis=1)
        best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        ids[active], near[active], open_[active] = (np.take_along_axis(x, best, axis=1) for x in (all_ids, all_near, all_open))
    return ids


def pruned(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """[point, edge]: up to EDGES diverse neighbours of each point from its candidates (-1: none)."""
    ordered = np.sort(candidates, axis=1)  # a candidate that is named twice counts once
    candidates = np.where(np.diff(ordered, axis=1, prepend=-2) == 0, -1, ordered)
    candidates[candidates == points[:, None]] = -1
    to_point = np.sum((vectors[candidates] - vectors[points][:, None]) ** 2, axis=2)
    to_point[candidates < 0] = np.inf
    order = np.argsort(to_point, axis=1, kind="stable")
    candidates, to_point = (np.take_along_axis(x, order, axis=1) for x in (candidates, to_point))
    spread = vectors[candidates]
    length = np.sum(spread**2, axis=2)
    between = length[:, :, None] + length[:, None] - 2 * spread @ spread.transpose(0, 2, 1)
    left = candidates >= 0
    kept = np.full((len(points), EDGES), -1)
    rows = np.arange(len(points))
    for edge in range(EDGES):
        first = left.argmax(axis=1)
        some = left[rows, first]
        if not some.any():
            break
        kept[some, edge] = candidates[rows, first][some]
        left &= RELAXED**2 * between[rows, first] > to_point
        left[rows, first] = False
    return kept


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """[vector, edge] neighbours of each vector (-1: none), and the central vector where searches start."""
    n = len(vectors)
    start = int(np.argmin(np.sum((vectors - vectors.mean(axis=0)) ** 2, axis=1)))
    graph = np.full((n, FULL), -1)
    order = np.random.default_rng(n).permutation(n)
    order = np.concatenate([[start], order[order != start]])
    done = 1
    while done < n:
        points = order[done : done + min(done, TOGETHER)]
        candidates = beam_search(vectors, graph, start, vectors[points], BUILD_BEAM)
        graph[points, :EDGES] = pruned(vectors, points, candidates)
        add_backwards(vectors, graph, points)
        done += len(points)
    return graph, start


def add_backwards(vectors: np.ndarray, graph: np.ndarray, points: np.ndarray) -> None:
    """Give every neighbour of ``points`` an edge back; full lists are pruned."""
    source, target = np.repeat(points, EDGES), graph[points, :EDGES].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((np.sum((vectors[source] - vectors[target]) ** 2, axis=1), target))
    source, target = source[order], target[order]
    nodes, first, many = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, many)
    close = place < EDGES  # of one batch, the nearest are enough to choose from
    incoming = np.full((len(nodes), EDGES), -1)
    incoming[np.repeat(np.arange(len(nodes)), many)[close], place[close]] = source[close]
    both = np.concatenate([graph[nodes], incoming], axis=1)
    both = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), axis=1)
    room = both[:, FULL] < 0
    graph[nodes[room]] = both[room, :FULL]
    crowded, both = nodes[~room], both[~room]
    graph[crowded] = -1
    for at in range(0, len(crowded), TOGETHER):
        some = crowded[at : at + TOGETHER]
        graph[some, :EDGES] = pruned(vectors, some, both[at : at + TOGETHER])


def even_lengths(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component, which makes all lengths equal; scaled to length 1."""
    squares = np.sum(vectors**2, axis=1)
    longest = squares.max()
    return np.column_stack([vectors, np.sqrt(longest - squares)]) / np.sqrt(longest)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column, all of one length, as rows of doubles."""
    return np.stack([np.asarray(v.values, np.float64) for v in column])


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(id, vector, size) of the vectors that take part: finite components without nulls, not all of them 0."""
    doubles = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return doubles.where(finite & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))


def distinct_vectors(vectors: DataFrame, nearest: int) -> DataFrame:
    """(size, vector, ids): each different vector once, with the ``nearest`` + 1 smallest ids of its rows.

    No query has room for more of them, even if it is one itself.
    """
    smallest = Window.partitionBy("size", "vector").orderBy("id")
    listed = vectors.withColumn("place", F.dense_rank().over(smallest)).where(F.col("place") <= nearest + 1)
    return listed.groupBy("size", "vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))


def shard_graphs(distinct: DataFrame, shards: DataFrame) -> DataFrame:
    """One row for each shard: its vectors, their ids and its graph; ``shards`` counts them by vector size."""
    # One row for each number of components.
    dealt = distinct.join(F.broadcast(shards), "size").withColumn("shard", F.pmod(F.xxhash64("vector"), F.col("shards")))

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("first", "ascending")])  # the same graph in every run
        points = matrix(table.column("vector"))
        graph, start = build_graph(even_lengths(points))
        row = {
            "size": [table.column("size")[0].as_py()],
            "shard": [table.column("shard")[0].as_py()],
            "vectors": [points.tobytes()],
            "ids": [table.column("ids").to_pylist()],
            "graph": [graph.astype(np.int32).tobytes()],
            "start": [start],
        }
        return pa.table(row, schema=pa.schema(kinds))

    kinds = {
        "size": pa.int32(), "shard": pa.int64(), "vectors": pa.binary(),
        "ids": pa.list_(pa.list_(pa.int64())), "graph": pa.binary(), "start": pa.int64(),
    }
    chosen = dealt.select("size", "shard", F.col("ids")[0].alias("first"), "ids", "vector")
    schema = "size int, shard long, vectors binary, ids array<array<long>>, graph binary, start long"
    return chosen.groupBy("size", "shard").applyInArrow(build, schema)


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", nearest: int = NEAREST
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``nearest`` vectors found for each query, its own row left out.

    ``score`` is the inner product in doubles; equal scores rank by smaller id.  Queries have the
    columns of ``vectors`` and meet the vectors of their own number of components.  Vectors that
    are null, all 0, or hold a null or a number that is not finite take no part, on either side.
    A query with fewer candidates gets them all; an empty table gives no rows.
    """
    distinct = stored(distinct_vectors(usable(vectors, vec_id, vector), nearest))
    shards = distinct.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / SHARD_VECTORS).alias("shards"))
    graphs = stored(shard_graphs(distinct, shards))
    asked = usable(queries, vec_id, vector).distinct()
    blocks = F.lit(asked.count() // BLOCK_QUERIES + 1)
    # Every shard meets every block of queries: such a pair is one unit of work.
    numbers = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    asked = asked.join(F.broadcast(shards), "size").select("size", "id", "vector", numbers.alias("shard"))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), blocks))
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        if left.num_rows and right.num_rows:
            shard = {name: left.column(name)[0] for name in left.column_names}
            points = np.frombuffer(shard["vectors"].as_py()).reshape(-1, shard["size"].as_py())
            graph = np.frombuffer(shard["graph"].as_py(), np.int32).reshape(len(points), -1)
            ids, wanted = right.column("id").to_numpy(), matrix(right.column("vector"))
            found = best_of_shard(points, shard["ids"].values, graph, shard["start"].as_py(), ids, wanted, nearest)
        query, near, score = found or [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table({"query_id": query, "vec_id": near, "score": score})

    pairs = graphs.groupBy("size", "shard", "block").cogroup(asked.groupBy("size", "shard", "block"))
    found = pairs.applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def best_of_shard(
    points: np.ndarray, ids: pa.ListArray, graph: np.ndarray, start: int, query_ids: np.ndarray, queries: np.ndarray, nearest: int
) -> list[np.ndarray]:
    """Query ids, vector ids and exact scores of the best that each query finds in a shard."""
    even = even_lengths(points)
    lengths = np.sqrt(np.sum(queries**2, axis=1, keepdims=True))
    walked = np.column_stack([queries / lengths, np.zeros(len(queries))])
    first, many = ids.offsets.to_numpy()[:-1], ids.value_lengths().to_numpy()
    each = ids.values.to_numpy()
    parts = []
    for at in range(0, len(queries), TOGETHER):
        beam = beam_search(even, graph, start, walked[at : at + TOGETHER], max(QUERY_BEAM, 2 * nearest))
        row, column = np.nonzero(beam >= 0)
        point = beam[row, column]
        score = np.einsum("ij,ij->i", points[point], queries[at + row])
        copies = many[point]
        place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        row, score, found = np.repeat(row, copies), np.repeat(score, copies), each[np.repeat(first[point], copies) + place]
        other = found != query_ids[at + row]
        row, score, found = row[other], score[other], found[other]
        order = np.lexsort((found, -score, row))
        row, score, found = row[order], score[order], found[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = rank < nearest
        parts.append((query_ids[at + row[best]], found[best], score[best]))
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def neighbours_of_every_twentieth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every row whose id is divisible by 20, among all rows."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))

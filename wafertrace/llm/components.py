"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafertrace.llm.shared import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge, other than the roots; root is its component's least node.

    ``edges`` has two long columns, ``a`` and ``b``.  Each round links every node's
    larger neighbours to its least neighbour, then its smaller ones (alternating stars),
    until nothing changes; the number of rounds grows with the logarithm of the graph.
    Rows never gather by component, and each round is kept in the shared folder.
    """

    def ordered(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        return rows.where("a <> b").distinct()

    now, before = stored(ordered(edges)), None
    while (found := now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = found
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stored(ordered(larger))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = stored(ordered(smaller.unionByName(least.select("a", F.col("least").alias("b")))))
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))

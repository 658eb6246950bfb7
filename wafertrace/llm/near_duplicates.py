"""N-gram Jaccard join: MinHash banding, then exact comparison of the full n-gram sets.

1. Documents with the same set of five-word runs are one node of a graph.
2. Every node's MinHash signature is cut into bands.  Nodes that share a band belong to
   one candidate group; a group is linked through its least node, never pair by pair.
3. The texts of each candidate group meet once, and all their pairs are compared by
   their full sets.  A large group is dealt into blocks, and each pair of blocks is a
   task of its own.  Tasks return counts and joined labels, not pairs.
4. Similar nodes form classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from wafertrace.llm.components import components
from wafertrace.llm.shared import WordHashes, free_name, gram_hashes, read_table, stored, texts

NGRAM = 5
SIMILARITY = 0.8
#: Share of pairs at exactly SIMILARITY that the bands find; more similar pairs are found more surely.
RECALL = 0.999
MAX_HASHES = 150
#: Nodes of a candidate group that one task compares with as many others.
BLOCK_NODES = 512
#: Set members compared at a time when a task counts what its nodes share.
COLUMNS = 4096


def banding(similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[int, int]:
    """(bands, rows): the longest bands that reach the recall with at most MAX_HASHES hashes."""
    best = (1, 1)
    for rows in range(1, MAX_HASHES + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > MAX_HASHES:
            break
        best = (bands, rows)
    return best


def shingles(cache: WordHashes, text: bytes) -> np.ndarray:
    """The set of five-word runs, as sorted hashes; a shorter text is one run, an empty one none."""
    words = text.split()
    return np.unique(gram_hashes(cache.of(words), min(NGRAM, len(words)))) if words else np.empty(0, np.uint64)


def band_hashes(grams: np.ndarray, factors: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of a set's MinHash signature."""
    least = np.full(len(factors), 2**64 - 1, np.uint64)
    for start in range(0, len(grams), COLUMNS):
        np.minimum(least, (factors[:, None] * grams[None, start : start + COLUMNS]).min(axis=1), out=least)
    rows = least.reshape(bands, -1)
    total = np.arange(bands, dtype=np.uint64)[:, None]
    return gram_hashes(np.concatenate([total, rows], axis=1).T, rows.shape[1] + 1)[0].view(np.int64)


def with_signature(docs: DataFrame, text: str, node: str, signature: str | None) -> DataFrame:
    """Add ``node``, a hash of the document's n-gram set (null without words), and its band hashes."""
    bands, rows = banding()
    factors = np.random.default_rng(5).integers(0, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for batch in batches:
            sets = [shingles(cache, value) for value in texts(batch, text)]
            nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 if len(s) else None for s in sets]
            batch = batch.append_column(node, pa.array(nodes, pa.int64()))
            if signature:
                keys = [band_hashes(s, factors, bands) if len(s) else None for s in sets]
                batch = batch.append_column(signature, pa.array(keys, pa.list_(pa.int64())))
            yield batch

    fields = [*docs.schema.fields, StructField(node, LongType())]
    if signature:
        fields.append(StructField(signature, ArrayType(LongType())))
    return docs.mapInArrow(sign, StructType(fields))


def candidate_groups(nodes: DataFrame) -> DataFrame:
    """(node, root, n_blocks, block) for each node that shares a band with another one."""
    buckets = nodes.select("node", F.explode("bands").alias("band"))
    least = buckets.groupBy("band").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = components(buckets.join(least, "band").select(F.col("node").alias("a"), F.col("least").alias("b")))
    members = found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
    sizes = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_NODES).cast("int").alias("n_blocks"))
    return members.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int"))


def linked(sets: list[np.ndarray], blocks: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """Matrix of the similar pairs; if the sets come from two blocks, only pairs across them."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    members, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = np.cumsum(counts > 1) - 1
    used = counts[at] > 1
    owner, at = owner[used], shared[at[used]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    common = np.zeros((n, n), np.float32)
    last = int(at[-1]) + 1 if len(at) else 0
    for start in range(0, last, COLUMNS):
        part = slice(*np.searchsorted(at, (start, start + COLUMNS)))
        table = np.zeros((n, min(COLUMNS, last - start)), np.float32)
        table[owner[part], at[part] - start] = 1
        common += table @ table.T
    union = sizes[:, None] + sizes[None, :] - common
    found = common >= similarity * union - 1e-3
    if blocks.min() != blocks.max():
        found &= blocks[:, None] != blocks[None, :]
    np.fill_diagonal(found, False)
    return found


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sorted rows of block pairs: each node's number of similar documents, and its local class."""
    cache, key = WordHashes(), None
    rows: list[tuple] = []

    def result() -> pa.RecordBatch:
        nodes, copies, blocks = (np.array(c) for c in list(zip(*rows, strict=True))[:3])
        similar = linked([r[3] for r in rows], blocks)
        labels, last = nodes, None
        while last is None or (labels != last).any():
            last = labels
            labels = np.minimum(labels, np.where(similar, labels[None, :], np.iinfo(np.int64).max).min(axis=1))
        return pa.record_batch([pa.array(nodes), pa.array(similar @ copies), pa.array(labels)], ["node", "links", "label"])

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("root", "low", "high", "node", "copies", "block")]
        for *now, node, copies, block, value in zip(*columns, texts(batch, "text"), strict=True):
            if now != key and rows:
                yield result()
                rows.clear()
            key = now
            rows.append((node, copies, block, shingles(cache, value)))
    if rows:
        yield result()


def similarity_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Documents as (doc_id, node), and nodes as (node, class_node, class_id, n_links).

    ``class_id`` is the least document id of the class and ``n_links`` the number of other
    documents with a similarity of at least SIMILARITY.  Documents without words have no node.
    """
    signed = stored(
        with_signature(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", "node", "bands").drop("text")
    )
    nodes = signed.where("node is not null").groupBy("node")
    nodes = stored(nodes.agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands")))
    groups = stored(candidate_groups(nodes).join(nodes.select("node", "first_id", "copies"), "node"))

    # One document of each node brings its text; repeated rows of that document are the same text.
    bring = signed.select("doc_id", "node").join(groups, "node").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    bring = bring.dropDuplicates(["node"])
    whole = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    whole = with_signature(whole.join(bring.select("doc_id").distinct(), F.col("id").eqNullSafe(F.col("doc_id")), "left_semi"), "text", "of", None)
    texts_of = whole.join(bring, (F.col("id").eqNullSafe(F.col("doc_id"))) & (F.col("of") == F.col("node")))
    texts_of = texts_of.select("root", "n_blocks", "block", "node", "copies", "text")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    tasks = texts_of.select("*", other).select(
        "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "copies", "block", "text"
    )
    tasks = tasks.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high", "node")
    compared = stored(tasks.mapInArrow(compare, "node long, links long, label long"))

    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classes = components(compared.select(F.col("node").alias("a"), F.col("label").alias("b")))
    table = (
        nodes.select("node", "first_id", "copies")
        .join(links, "node", "left")
        .join(classes, "node", "left")
        .withColumn("class_node", F.coalesce("root", "node"))
    )
    least = table.groupBy("class_node").agg(F.min("first_id").alias("class_id"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    table = table.join(least, "class_node").select("node", "class_node", "class_id", "first_id", n_links.alias("n_links"))
    return signed.select("doc_id", "node"), stored(table)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates, and the number of documents it is similar to."""
    docs, nodes = similarity_classes(read_table(spark, tables_dir, "documents"))
    return docs.join(nodes, "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class: that with the least id, once if its row is repeated.

    Documents without words have no near duplicates and all stay.
    """
    node = free_name(docs, "_node")
    _, nodes = similarity_classes(docs, doc_id, text)
    kept = nodes.where(F.col("first_id").eqNullSafe(F.col("class_id"))).groupBy("class_node")
    kept = kept.agg(F.min(F.struct("node", "class_id")).alias("kept")).select(
        F.col("kept.node").alias(node), F.struct("kept.class_id").alias(node + "id")
    )
    worded = F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    found = with_signature(docs.where(worded), text, node, None).join(kept, node)
    found = found.where(F.col(doc_id).eqNullSafe(F.col(node + "id.class_id"))).dropDuplicates([node])
    return found.select(*docs.columns).unionByName(docs.where(~worded))

"""Suffix-array dedup: remove every byte covered by a long string that also occurs elsewhere.

1. Each text is cut into content-defined segments (see ``segments``).  Counting segments by
   anchor and content finds the anchors that occur more than once; identical copies, however
   many, become one row there.
2. One text of each such segment goes to the task of its anchor.  A task joins whole anchor
   groups to texts of a few megabytes, builds their run-length index and streams matching
   statistics from it, which show every match of at least the wanted length.
3. The marked bytes return to all copies of a segment and are cut from the documents.

Anchors with very many different segments would not fit in one index.  Their windows are
hashed and counted by Spark instead, which gives the same marks with bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafertrace.llm.run_index import RunIndex
from wafertrace.llm.segments import ANCHOR_BYTES, byte_gram_hashes, segments
from wafertrace.llm.shared import STEP, mix, read_table, stored, texts

LENGTH = 400
#: Bytes of text in one index (a task needs about a hundred times as much memory).
INDEX_BYTES = 1_500_000
#: Different segments of one anchor that an index takes; more are counted window by window.
INDEX_SEGMENTS = 8_000


def document_key(doc_id: str, text: str) -> F.Column:
    """Names a document by its id and text, so that unclear ids cannot mix up two texts."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Segments of each text: anchor and content hash, first byte, and number of windows."""
    for batch in batches:
        parts: list[list[np.ndarray]] = []
        for key, value in zip(batch.column("key").to_pylist(), texts(batch, "text"), strict=True):
            if len(value) < length:
                continue
            hashes = byte_gram_hashes(np.frombuffer(value, np.uint8))
            first, count, anchor = segments(hashes, length - ANCHOR_BYTES + 1)
            ends = (first + count + length - 1).tolist()
            content = [xxhash.xxh3_64_intdigest(value[s:e]) for s, e in zip(first.tolist(), ends, strict=True)]
            parts.append([np.full(len(first), key), hashes[anchor].view(np.int64), np.array(content, np.uint64).view(np.int64), first, count])
        if parts:
            columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
            kinds = [pa.int64()] * 3 + [pa.int32()] * 2
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["key", "anchor", "content", "first", "windows"])


def bring(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The texts of the wanted segments."""
    for batch in batches:
        for wanted, value in zip(batch.column("wanted"), texts(batch, "text"), strict=True):
            rows = wanted.values
            first, windows = (rows.field(c).to_numpy() for c in ("first", "windows"))
            parts = [value[s : s + n + length - 1] for s, n in zip(first.tolist(), windows.tolist(), strict=True)]
            yield pa.record_batch(
                [*(rows.field(c) for c in ("anchor", "content", "copies", "many")), pa.array(parts, pa.binary())],
                ["anchor", "content", "copies", "many", "part"],
            )


def runs(covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def index_matches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Marked runs of each segment, from indexes over whole anchor groups (the rows come sorted by anchor)."""
    rows: list[tuple] = []
    size, last = 0, None

    def marked() -> pa.RecordBatch:
        found = RunIndex([r[3] for r in rows]).long_matches(length)
        out = []
        for (anchor, content, copies, part), covered in zip(rows, found, strict=True):
            starts, ends = ([0], [len(part)]) if copies > 1 else runs(covered)
            if len(starts):
                out.append((anchor, content, starts, ends))
        columns = zip(*out, strict=True) if out else [()] * 4
        kinds = [pa.int64()] * 2 + [pa.list_(pa.int32())] * 2
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor", "content", "starts", "ends"])

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("anchor", "content", "copies", "part")]
        for row in zip(*columns, strict=True):
            if size >= INDEX_BYTES and row[0] != last:
                yield marked()
                rows.clear()
                size = 0
            rows.append(row)
            size, last = size + len(row[3]), row[0]
    if rows:
        yield marked()


def window_hashes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A hash of each window of each segment."""
    power = np.array([pow(STEP, i, 2**64) for i in range(length)], np.uint64)
    for batch in batches:
        hashes = []
        for value in texts(batch, "part"):
            view = np.lib.stride_tricks.sliding_window_view(np.frombuffer(value, np.uint8), length)
            hashes.append(mix((view * power).sum(axis=1, dtype=np.uint64)).view(np.int64))
        yield batch.drop_columns(["part"]).append_column("hashes", pa.array(hashes, pa.list_(pa.int64())))


def counted_matches(parts: DataFrame, length: int) -> DataFrame:
    """The marks of ``index_matches`` for anchors with very many segments, by counting window hashes."""
    hashes = parts.select("anchor", "content", "copies", "part").mapInArrow(
        lambda batches: window_hashes(batches, length), "anchor long, content long, copies long, hashes array<long>"
    )
    windows = hashes.select("anchor", "content", "copies", F.posexplode("hashes").alias("at", "hash"))
    twice = windows.groupBy("hash").agg(F.sum("copies").alias("n")).where("n > 1").select("hash")
    found = windows.join(twice, "hash").groupBy("anchor", "content").agg(F.sort_array(F.collect_list("at")).alias("starts"))
    return found.select("anchor", "content", "starts", F.transform("starts", lambda s: s + length).alias("ends"))


def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for starts, ends, value in zip(batch.column("starts"), batch.column("ends"), texts(batch, "text"), strict=True):
            steps = np.zeros(len(value) + 1, np.int32)
            if starts.is_valid:
                np.add.at(steps, starts.values.to_numpy(), 1)
                np.add.at(steps, ends.values.to_numpy(), -1)
            covered = np.cumsum(steps)[:-1] > 0
            kept = np.frombuffer(value, np.uint8)[~covered].tobytes()
            rows.append((len(value), len(value) - len(kept), len(runs(covered)[0]), kept))
        columns = zip(*rows, strict=True) if rows else [()] * 4
        kinds = [pa.int64()] * 3 + [pa.binary()]
        yield pa.record_batch(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def without_repeated_bytes(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) with the bytes of each text that no repeat covers.

    A repeat is a string of ``length`` bytes that starts at two places or more, in one text or
    several.  All its places are removed.  A null text is empty; repeated rows are copies of
    each other.  ``length`` must be over ANCHOR_BYTES.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), document_key(doc_id, text).alias("key"))
    schema = "key long, anchor long, content long, first int, windows int"
    found = stored(rows.select("key", "text").mapInArrow(lambda batches: cut(batches, length), schema))

    contents = found.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "first", "windows")).alias("at")
    )
    anchors = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    wanted = stored(contents.join(anchors, "anchor"))
    many = wanted.groupBy("anchor").agg((F.count(F.lit(1)) > INDEX_SEGMENTS).alias("many"))
    asked = wanted.join(many, "anchor").groupBy(F.col("at.key").alias("key"))
    asked = asked.agg(F.collect_list(F.struct("anchor", "content", "copies", "many", "at.first", "at.windows")).alias("wanted"))
    parts = rows.select("key", "text").join(asked, "key").mapInArrow(
        lambda batches: bring(batches, length), "anchor long, content long, copies long, many boolean, part binary"
    )
    parts = stored(parts)

    indexed = parts.where("not many").drop("many").repartition("anchor").sortWithinPartitions("anchor")
    marks = indexed.mapInArrow(
        lambda batches: index_matches(batches, length), "anchor long, content long, starts array<int>, ends array<int>"
    )
    marks = stored(marks.unionByName(counted_matches(parts.where("many"), length)))

    placed = found.join(marks, ["anchor", "content"]).groupBy("key")
    placed = placed.agg(
        *(F.flatten(F.collect_list(F.transform(c, lambda x: x + F.col("first")))).alias(c) for c in ("starts", "ends"))
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(placed, "key", "left").select("doc_id", "text", "starts", "ends").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a checksum of what stays."""
    rows = without_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return rows.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")

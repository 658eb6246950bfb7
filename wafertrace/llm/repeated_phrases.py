"""Substring dedup with repeated-phrase automata: later copies of word passages are removed.

1. Every window of twenty words has an anchor (see ``segments``).  The anchors' hashes are
   counted first; a bitmap of fixed size then tells most unrepeated segments apart before
   anything else of them is moved.
2. One text of each different segment goes to the task of its anchor.  There, the passages
   that recur are confirmed and compiled into an Aho-Corasick automaton, shard by shard, and
   the shard's texts stream through it to locate every occurrence of every passage.
3. All occurrences but the earliest one are marked and cut from the documents.

Anchors with very many different segments would not fit in one automaton.  Their windows are
hashed and compared by Spark instead, which gives the same marks with bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafertrace.llm.repeated_bytes import document_key, runs
from wafertrace.llm.segments import segments
from wafertrace.llm.shared import WordHashes, gram_hashes, mix, read_table, stored, texts

WINDOW = 20
ANCHOR_WORDS = 5
#: Bits that mark repeated anchors (8 MB); with more anchors, more unrepeated segments pass.
FILTER_BITS = 1 << 26
#: Bytes of text whose passages are compiled into one automaton.
SHARD_BYTES = 1_000_000
#: Different segments of one anchor that a shard takes; more are compared window by window.
SHARD_SEGMENTS = 8_000


def anchors_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first window, number of windows) of each segment of a text's word hashes."""
    grams = gram_hashes(hashes, ANCHOR_WORDS)
    first, count, anchor = segments(grams, WINDOW - ANCHOR_WORDS + 1)
    return grams[anchor] if len(first) else grams[:0], first, count


def anchor_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache = WordHashes()
    for batch in batches:
        found = [anchors_of(cache.of(value.split()))[0] for value in texts(batch, "text")]
        yield pa.record_batch({"anchor": pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))})


def repeated_anchors(docs: DataFrame) -> np.ndarray:
    """Bitmap with the bits of all anchors that occur twice or more."""
    anchors = docs.select("text").mapInArrow(anchor_hashes, "anchor long").groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    bit = F.expr("shiftleft(1L, cast(anchor & 63 as int))")
    words = anchors.where("n > 1").groupBy(F.expr(f"shiftright(anchor & {FILTER_BITS - 1}, 6)").alias("word")).agg(F.bit_or(bit).alias("bits"))
    found, bits = words.toArrow(), np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits


def cut(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The segments of each text whose anchor may be repeated."""
    cache = WordHashes()
    for batch in batches:
        parts, rows = [], []
        for row, value in enumerate(texts(batch, "text")):
            hashes = cache.of(value.split())
            anchor, first, count = anchors_of(hashes)
            anchor = anchor.view(np.int64)
            passed = (bits[(anchor & (FILTER_BITS - 1)) >> 6] >> (anchor & 63)) & 1 == 1
            if passed.any():
                anchor, first, count = anchor[passed], first[passed], count[passed]
                # A segment has under twice WINDOW words, so its first and last windows hold all of them.
                whole = gram_hashes(hashes, WINDOW)
                content = mix(whole[first] + mix(whole[first + count - 1]) + count.astype(np.uint64))
                parts.append((anchor, content.view(np.int64), first, count))
                rows.append(np.full(len(first), row))
        if parts:
            at = pa.array(np.concatenate(rows))
            columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
            kinds = [pa.int64()] * 2 + [pa.int32()] * 2
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(at) for c in ("key", "doc_id")), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["key", "doc_id", "anchor", "content", "first", "windows"],
            )


def bring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the wanted segments, joined by single spaces."""
    names = ["anchor", "content", "first", "many"]
    for batch in batches:
        for doc, wanted, value in zip(batch.column("doc_id"), batch.column("wanted"), texts(batch, "text"), strict=True):
            rows, words = wanted.values, value.split()
            first, windows = (rows.field(c).to_pylist() for c in ("first", "windows"))
            parts = [b" ".join(words[s : s + n + WINDOW - 1]) for s, n in zip(first, windows, strict=True)]
            owner = pa.array([doc.as_py()] * len(parts), batch.column("doc_id").type)
            yield pa.record_batch([owner, *(rows.field(c) for c in names), pa.array(parts, pa.binary())], ["doc_id", *names, "part"])


def later_copies(places: list[tuple], parts: list[bytes]) -> list[np.ndarray]:
    """For each text, which of its words lie in a window that starts earlier in another text.

    ``places`` holds each text's (document, first word), which order the texts.
    """
    cache, words = WordHashes(), [p.split() for p in parts]
    order = {d: i for i, d in enumerate(sorted({d for d, _ in places}, key=lambda d: (d is not None, d)))}
    start = [(order[d] << 32) + first for d, first in places]
    grams = [gram_hashes(cache.of(w), WINDOW) for w in words]
    place = np.concatenate([s + np.arange(len(g)) for s, g in zip(start, grams, strict=True)])
    hashes = np.concatenate(grams)

    # Passages: runs of windows whose earliest copies follow each other elsewhere.
    by = np.lexsort((place, hashes))
    new = np.concatenate([[True], hashes[by][1:] != hashes[by][:-1]])
    earliest = np.empty(len(place), np.int64)
    earliest[by] = place[by][np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))]
    copied, text = earliest != place, np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    joined = copied[1:] & copied[:-1] & (text[1:] == text[:-1]) & (earliest[1:] == earliest[:-1] + 1)
    begin = np.flatnonzero(copied & ~np.append(False, joined))
    end = np.flatnonzero(copied & ~np.append(joined, False))
    offset = np.concatenate([np.arange(len(g)) for g in grams])
    passages = {b" ".join(words[text[b]][offset[b] : offset[e] + WINDOW]) for b, e in zip(begin.tolist(), end.tolist(), strict=True)}

    covered = [np.zeros(len(w), bool) for w in words]
    if not passages:
        return covered
    automaton = ahocorasick.Automaton()
    for number, passage in enumerate(sorted(passages)):
        automaton.add_word(f" {passage.decode('latin-1')} ", (number, passage.count(b" ") + 1))
    automaton.make_automaton()
    found: list[list[tuple[int, int, int, int]]] = [[] for _ in passages]
    for i, part in enumerate(parts):
        spaces = np.flatnonzero(np.frombuffer(b" %b " % part, np.uint8) == 32)
        hits = list(automaton.iter(f" {part.decode('latin-1')} "))
        ends = np.searchsorted(spaces, [at for at, _ in hits]).tolist()
        for last, (_, (number, length)) in zip(ends, hits, strict=True):
            found[number].append((start[i] + last - length, i, last - length, last))
    for occurrences in found:
        first = min(occurrences)[0]
        for at, i, low, high in occurrences:
            if at != first:
                covered[i][low:high] = True
    return covered


def phrase_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marked runs of words of each segment's earliest copy (the rows come sorted by anchor)."""
    rows: list[tuple] = []
    size, last = 0, None

    def marked() -> pa.RecordBatch:
        found = later_copies([(r[1], r[2]) for r in rows], [r[4] for r in rows])
        out = [(r[0], r[3], *runs(c)) for r, c in zip(rows, found, strict=True) if c.any()]
        columns = zip(*out, strict=True) if out else [()] * 4
        kinds = [pa.int64()] * 2 + [pa.list_(pa.int32())] * 2
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor", "content", "starts", "ends"])

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("anchor", "doc_id", "first", "content", "part")]
        for row in zip(*columns, strict=True):
            if size >= SHARD_BYTES and row[0] != last:
                yield marked()
                rows.clear()
                size = 0
            rows.append(row)
            size, last = size + len(row[4]), row[0]
    if rows:
        yield marked()


def window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache = WordHashes()
    for batch in batches:
        hashes = [gram_hashes(cache.of(value.split()), WINDOW).view(np.int64) for value in texts(batch, "part")]
        yield batch.drop_columns(["part"]).append_column("hashes", pa.array(hashes, pa.list_(pa.int64())))


def compared_matches(parts: DataFrame) -> DataFrame:
    """The marks of ``phrase_matches`` for anchors with very many segments, by comparing window hashes."""
    kind = parts.schema["doc_id"].dataType.simpleString()
    hashes = parts.select("anchor", "doc_id", "first", "content", "part").mapInArrow(
        window_hashes, f"anchor long, doc_id {kind}, first int, content long, hashes array<long>"
    )
    windows = hashes.select("anchor", "content", "doc_id", "first", F.posexplode("hashes").alias("at", "hash"))
    windows = windows.withColumn("place", F.struct("doc_id", F.col("first") + F.col("at")))
    earliest = windows.groupBy("hash").agg(F.min("place").alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = windows.join(earliest, "hash").where(~F.col("place").eqNullSafe(F.col("earliest")))
    found = found.groupBy("anchor", "content").agg(F.sort_array(F.collect_list("at")).alias("starts"))
    return found.select("anchor", "content", "starts", F.transform("starts", lambda s: s + WINDOW).alias("ends"))


def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for starts, ends, value in zip(batch.column("starts"), batch.column("ends"), texts(batch, "text"), strict=True):
            words = value.split()
            kept = words
            if starts.is_valid:
                steps = np.zeros(len(words) + 1, np.int32)
                np.add.at(steps, starts.values.to_numpy(), 1)
                np.add.at(steps, ends.values.to_numpy(), -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(steps)[:-1] == 0).tolist()]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        columns = zip(*rows, strict=True) if rows else [()] * 3
        kinds = [pa.int64()] * 2 + [pa.string()]
        yield pa.record_batch(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def without_repeated_phrases(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) with the words that no later copy of a window covers.

    A window is WINDOW consecutive words.  Its earliest copy stays: the one in the least
    document id (null first), then at the first word.  Rows with equal ids count as one
    document.  A null text has no words.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), document_key(doc_id, text).alias("key"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    bits = docs.sparkSession.sparkContext.broadcast(repeated_anchors(rows))
    schema = f"key long, doc_id {kind}, anchor long, content long, first int, windows int"
    found = stored(rows.select("key", "doc_id", "text").mapInArrow(lambda batches: cut(batches, bits.value), schema))

    place = F.struct("doc_id", "first", "key", "windows")
    contents = found.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("at"))
    anchors = contents.groupBy("anchor").agg(F.sum("copies").alias("n"), F.count(F.lit(1)).alias("different"))
    many = (F.col("different") > SHARD_SEGMENTS).alias("many")
    wanted = stored(contents.join(anchors.where("n > 1"), "anchor").select("anchor", "content", "at", "different", many))
    # Copies of one segment need no comparison: no two windows of a segment are equal.
    asked = wanted.where("different > 1").groupBy(F.col("at.key").alias("key"))
    asked = asked.agg(F.collect_list(F.struct("anchor", "content", "at.first", "at.windows", "many")).alias("wanted"))
    parts = rows.join(asked, "key").select("doc_id", "wanted", "text")
    parts = stored(parts.mapInArrow(bring, f"doc_id {kind}, anchor long, content long, first int, many boolean, part binary"))

    sharded = parts.where("not many").drop("many").repartition("anchor").sortWithinPartitions("anchor")
    marks = sharded.mapInArrow(phrase_matches, "anchor long, content long, starts array<int>, ends array<int>")
    marks = stored(marks.unionByName(compared_matches(parts.where("many"))))

    # The earliest copy of a segment loses what was marked in it; every other copy is a later copy as a whole.
    placed = found.join(wanted.select("anchor", "content", "at"), ["anchor", "content"]).join(marks, ["anchor", "content"], "left")
    earliest = F.col("doc_id").eqNullSafe(F.col("at.doc_id")) & (F.col("first") == F.col("at.first"))
    none = F.array().cast("array<int>")
    starts = F.when(earliest, F.coalesce("starts", none)).otherwise(F.array(F.lit(0)))
    ends = F.when(earliest, F.coalesce("ends", none)).otherwise(F.array(F.col("windows") + WINDOW - 1))
    placed = placed.select("key", "first", starts.alias("starts"), ends.alias("ends")).where(F.size("starts") > 0).groupBy("key")
    placed = placed.agg(
        *(F.flatten(F.collect_list(F.transform(c, lambda x: x + F.col("first")))).alias(c) for c in ("starts", "ends"))
    )
    return rows.join(placed, "key", "left").select("doc_id", "text", "starts", "ends").mapInArrow(
        remove, f"doc_id {kind}, n_words long, n_removed long, kept string"
    )


def repeated_phrase_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document are later copies, and a checksum of what stays."""
    rows = without_repeated_phrases(read_table(spark, tables_dir, "documents"))
    return rows.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")

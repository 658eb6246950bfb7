"""Benchmark decontamination: n-gram seeds, then Smith-Waterman alignment.

Each test item is looked for through all its runs of three words, also with a word or two
between them.  Where a document holds such a seed and enough of the item's words around it,
these words are aligned with the item, so copies with replaced, added or missing words
still score high.  The test
items are the query set: they go to the tasks in blocks of bounded size, and every block
meets every document without moving any text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wafertrace.llm.shared import STEP, WordHashes, read_table, texts

#: A seed is three words in order that lie within so many words of an item, and of a document.  Whatever
#: the edits, an alignment that reaches MIN_SIMILARITY holds one: with fewer matches that close, the
#: words between them cost too much.
ITEM_SPAN, DOCUMENT_SPAN = 4, 5
#: Bits of a seed's hash that tell at once that most runs of a document are no seeds.
MARK_BITS = 20
#: Items of fewer words are too short to tell a copy from chance; they match nothing.
MIN_ITEM_WORDS = 3
#: Items of fewer words only match as they are, as one whole run of words.
MIN_EDITED_WORDS = 8
#: Alignment scores, and the share of an item's full score that makes a document contaminated.
MATCH, MISMATCH, GAP = 2, 1, 1
MIN_SIMILARITY = 0.5
#: Test items are sent to the tasks in blocks of about this many characters.
BLOCK_CHARS = 8_000_000
#: ASCII marks separate words; they and letter case do not matter in a comparison.
PLAIN = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    return text.decode().lower().encode().translate(PLAIN).split()


def seed_hashes(hashes: np.ndarray, span: int) -> np.ndarray:
    """Hashes [choice, place] of the word at each place and two later ones, for each choice within ``span`` words."""
    n = len(hashes)
    padded = np.concatenate([hashes, np.zeros(span - 1, np.uint64)])
    second = padded * np.uint64(STEP)
    first = second[:n] * np.uint64(STEP)
    return np.stack([first + second[i : i + n] + padded[j : j + n] for i, j in combinations(range(1, span), 2)])


@dataclass
class Items:
    """A block of test items: ids, word hashes in order and as sets, and where each seed stands in which item."""

    ids: list
    words: list[np.ndarray]
    known: list[frozenset[int]]
    seeds: np.ndarray
    marks: np.ndarray
    places: list[list[tuple[int, int]]]

    @classmethod
    def of(cls, ids: list, words: list[np.ndarray]) -> Items:
        places = defaultdict(list)
        for i, hashes in enumerate(words):
            for choice in seed_hashes(hashes, ITEM_SPAN).tolist():
                for at, seed in enumerate(choice):
                    places[seed].append((i, at))
        seeds = np.array(sorted(places), np.uint64)
        marks = np.zeros(1 << MARK_BITS, bool)
        marks[seeds >> np.uint64(64 - MARK_BITS)] = True
        return cls(ids, words, [frozenset(w.tolist()) for w in words], seeds, marks, [places[s] for s in seeds.tolist()])

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a document's words hold a seed, and which one."""
        found = seed_hashes(hashes, DOCUMENT_SPAN).ravel()
        at = np.flatnonzero(self.marks[found >> np.uint64(64 - MARK_BITS)])
        if not len(at):
            return at, at
        which = np.searchsorted(self.seeds, found[at]).clip(max=len(self.seeds) - 1)
        same = self.seeds[which] == found[at]
        return at[same] % len(hashes), which[same]

    def matches(self, hashes: np.ndarray, least: float) -> Iterator[tuple[int, float, int, int]]:
        """(item, similarity, first word, end word) of each item that the document copies with that similarity or more."""
        starts = defaultdict(set)
        for at, which in zip(*map(np.ndarray.tolist, self.hits(hashes)), strict=True):
            for item, offset in self.places[which]:
                starts[item].add(at - offset)
        document = hashes.tolist() if starts else []
        for item, found in starts.items():
            words, known = self.words[item], self.known[item]
            n, best = len(words), (0.0, 0, 0)
            if n < MIN_EDITED_WORDS:
                whole = [start for start in found if start >= 0 and np.array_equal(hashes[start : start + n], words)]
                if whole:
                    yield item, 1.0, min(whole), min(whole) + n
                continue
            added = int(MATCH * n * (1 - least) / GAP)  # more words than that between the item's cost too much
            ordered = sorted(found)
            region = [ordered[0], ordered[0]]
            for start in [*ordered[1:], None]:
                if start is not None and start - region[1] <= n:
                    region[1] = start
                    continue
                first = max(0, region[0] - added)
                last = region[1] + n + added
                # The score cannot be reached if too many of the item's words are nowhere in the passage.
                missing = len(known) - len(known.intersection(document[first:last]))
                if (n - missing) / n >= least:
                    score, begin, end = align(words, hashes[first:last])
                    best = max(best, (score / (MATCH * n), first + begin, first + end))
                region = [start, start]
            if best[0] >= least:
                yield item, *best


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment score of two word runs, and the part of the passage it covers."""
    n = len(passage)
    steps = GAP * np.arange(n + 1)
    row, origin = np.zeros(n + 1, np.int64), np.arange(n + 1)
    best = (0, 0, 0)
    for word in item:
        step = np.where(passage == word, MATCH, -MISMATCH)
        new, source = np.zeros(n + 1, np.int64), np.arange(n + 1)
        diagonal, above = row[:-1] + step, row[1:] - GAP
        value = np.maximum(diagonal, above)
        source[1:] = np.where(value > 0, np.where(diagonal >= above, origin[:-1], origin[1:]), source[1:])
        new[1:] = np.maximum(value, 0)
        # A gap in the item carries a score to the right: the running maximum of score + gap cost so far.
        carried = np.maximum.accumulate(new + steps)
        from_left = np.maximum.accumulate(np.where(new + steps == carried, np.arange(n + 1), 0))
        row, origin = carried - steps, source[from_left]
        at = int(row.argmax())
        if row[at] > best[0]:
            best = (int(row[at]), int(origin[at]), at)
    return best


def item_blocks(benchmark: DataFrame, item_id: str, item: str) -> Iterator[Items]:
    """The test items in blocks of bounded size."""
    items = benchmark.where(F.col(item).isNotNull()).select(F.col(item_id).alias("id"), F.col(item).alias("text")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).orderBy("id", "text").collect()
        cache = WordHashes()
        words = [cache.of(plain_words(r.text.encode())) for r in rows]
        long = [i for i, w in enumerate(words) if len(w) >= MIN_ITEM_WORDS]
        if not long:
            continue
        yield Items.of([rows[i].id for i in long], [words[i] for i in long])


def contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item: str = "text",
    least: float = MIN_SIMILARITY,
) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, end_word) of each document and test item it copies.

    ``similarity`` is the best alignment's share of the item's full score.  Null and
    short texts hold nothing; with an empty table there are no rows.
    """
    kinds = docs.schema[doc_id].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, first_word long, end_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark, item_id, item):

        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            cache = WordHashes()
            for batch in batches:
                rows = [
                    (row, items.ids[i], *rest)
                    for row, value in enumerate(texts(batch, "text"))
                    for i, *rest in items.matches(cache.of(plain_words(value)), least)
                ]
                at, *columns = zip(*rows, strict=True) if rows else [()] * 5
                kinds = [out.field(i).type for i in range(1, 5)]
                columns = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), *columns], names=out.names)

        out = to_arrow_schema(found.schema)
        found = found.unionByName(
            docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(search, found.schema)
        )
    return found


def without_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item: str = "text") -> DataFrame:
    """``docs`` without the documents that copy a test item; null texts stay."""
    for items in item_blocks(benchmark, item_id, item):

        def keep(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            cache = WordHashes()
            for batch in batches:
                clean = [not any(True for _ in items.matches(cache.of(plain_words(value)), MIN_SIMILARITY)) for value in texts(batch, text)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that copies a benchmark item, with the item and the place."""
    return contaminated_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

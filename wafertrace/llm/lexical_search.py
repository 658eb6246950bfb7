"""Ranked lexical search: dense tiles of documents and query items, multiplied as matrices.

A document's score for an item is the sum, over the item's terms, of the term's weight
(rarer terms count more) times its impact in the document (its occurrences, damped by the
document's length).  Both are whole numbers, so every score is exact and equal scores are
equal everywhere:

1. One pass over the texts counts each document's terms and keeps those that an item holds.
2. Totals over all documents give the weights.
3. Items are put in tiles with a small common vocabulary.  A tile's weights (item, term)
   times the impacts (term, document) of a tile of documents are one matrix product in
   doubles.  Its sums stay below 2**53, where doubles hold every whole number.
4. Each task keeps the best documents of every item, ties to the smaller id, and the best
   of all tasks are the result.

The items are the query set: they go to the tasks in blocks of bounded size, and every
block meets every document without moving any text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wafertrace.llm.shared import read_table, stored, texts

#: Documents returned for each item.
BEST = 50
#: Size of a tile: terms of its items together, and documents.
TILE_TERMS, TILE_DOCUMENTS = 2048, 1024
#: Query items are sent to the tasks in blocks of about this many characters.
BLOCK_CHARS = 4_000_000
#: Scales that make weights and impacts whole numbers, and how far a document's length damps an impact (of 100).
WEIGHT_SCALE, IMPACT_SCALE, BY_LENGTH = 1000, 1_000_000, 50
#: Terms are runs of digits, letters and non-ASCII characters; only ASCII capitals are lowered.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return text.translate(TERM_BYTES).split()


@dataclass
class Queries:
    """A block of query items: their ids, each item's terms as numbers, and the number of each term."""

    ids: list
    terms: list[np.ndarray]
    numbers: dict[bytes, int]

    @classmethod
    def of(cls, items: dict[object, set[bytes]]) -> Queries:
        numbers = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
        terms = [np.array(sorted(numbers[t] for t in found), np.int64) for found in items.values()]
        return cls(list(items), terms, numbers)


def query_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[Queries]:
    """The items that have terms, in blocks of bounded size; rows with one id make up one item."""
    rows = items.where(F.col(text).isNotNull()).select(F.col(item_id).alias("id"), F.col(text).alias("text")).distinct()
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for number in range(blocks):
        found: dict[object, set[bytes]] = {}
        for row in rows.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).orderBy("id", "text").toLocalIterator():
            found.setdefault(row.id, set()).update(terms_of(row.text.encode()))
        found = {i: t for i, t in found.items() if t}
        if found:
            yield Queries.of(found)


def term_counts(docs: DataFrame, doc_id: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts) of every document with a term: all its terms, and which of ``numbers`` it holds how often."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            ids, lengths, held, times = [], [], [], []
            for at, value in enumerate(texts(batch, "text")):
                words = terms_of(value)
                if words:
                    found = np.array([i for i in map(number, words) if i is not None], np.int32)
                    each, often = np.unique(found, return_counts=True)
                    ids.append(at), lengths.append(len(words)), held.append(each), times.append(often)
            ends = pa.array(np.cumsum([0, *map(len, held)]), pa.int32())
            lists = [
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate([[], *values]).astype(kind)))
                for values, kind in ((held, np.int32), (times, np.int64))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(ids, pa.int64())), pa.array(lengths, pa.int64()), *lists],
                ["doc_id", "n", "terms", "counts"],
            )

    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return chosen.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """Whole-number weight of terms that so many of the documents hold."""
    return np.array([math.floor(WEIGHT_SCALE * math.log((2 * documents + 2) / (2 * h + 1))) for h in holding.tolist()], np.float64)


def impacts(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Whole-number impact of a term that occurs so often in a document with that damping; below IMPACT_SCALE."""
    return IMPACT_SCALE * 1000 * counts // (1000 * counts + 20 * damping)


def length_damping(lengths: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """100 for a document of mean length, less for shorter ones, more for longer ones."""
    return np.array([100 - BY_LENGTH + BY_LENGTH * n * documents // all_terms for n in lengths.tolist()], np.int64)


@dataclass
class Slice:
    """Part of a tile's vocabulary, in order, and the weights of its (item, term) pairs."""

    terms: np.ndarray
    item: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def matrix(self, items: int) -> np.ndarray:
        dense = np.zeros((items, len(self.terms)))
        dense[self.item, self.term] = self.weight
        return dense


@dataclass
class ItemTile:
    """Items with a small common vocabulary; only an item with more terms than a tile holds has several slices."""

    rows: np.ndarray
    slices: list[Slice]


def item_tiles(queries: Queries, weights: np.ndarray) -> list[ItemTile]:
    """Items in turn share a tile until their terms fill it."""
    groups: list[list[int]] = []
    together: set[int] = set()
    for i, terms in enumerate(queries.terms):
        together.update(terms.tolist())
        if not groups or len(together) > TILE_TERMS:
            groups.append([])
            together = set(terms.tolist())
        groups[-1].append(i)
    tiles = []
    for rows in groups:
        item = np.repeat(np.arange(len(rows)), [len(queries.terms[i]) for i in rows])
        term = np.concatenate([queries.terms[i] for i in rows])
        vocabulary, slices = np.unique(term), []
        for start in range(0, len(vocabulary), TILE_TERMS):
            part = vocabulary[start : start + TILE_TERMS]
            inside = (term >= part[0]) & (term <= part[-1])
            weight = weights[term[inside]]
            if np.bincount(item[inside], weight).max() * IMPACT_SCALE >= 2**53:
                raise OverflowError("a tile's sums of weights and impacts must stay below 2**53")
            slices.append(Slice(part, item[inside], np.searchsorted(part, term[inside]), weight))
        tiles.append(ItemTile(np.array(rows), slices))
    return tiles


class BestDocuments:
    """The best documents of each item so far: larger scores first, equal ones by smaller id."""

    def __init__(self, items: int, most: int) -> None:
        self.most = most
        self.scores = [np.empty(0, np.int64)] * items
        self.ids = [np.empty(0, np.int64)] * items
        self.least = np.ones(items, np.int64)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` [row, document]; documents that tie with the last kept one may still replace it."""
        good = scores >= self.least[rows, None]
        for at in np.flatnonzero(good.any(axis=1)).tolist():
            item, new = rows[at], good[at]
            s = np.concatenate([self.scores[item], scores[at, new]])
            d = np.concatenate([self.ids[item], ids[new]])
            order = np.lexsort((d, -s))[: self.most]
            self.scores[item], self.ids[item] = s[order], d[order]
            if len(order) == self.most:
                self.least[item] = s[order[-1]]


def best_in_tasks(counted: DataFrame, queries: Queries, weights: np.ndarray, documents: int, all_terms: int, most: int) -> DataFrame:
    """(item, doc_id, score): each task's best documents of each item (by its number)."""
    sent = counted.sparkSession.sparkContext.broadcast((item_tiles(queries, weights), len(queries.ids), len(weights)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, n_items, n_terms = sent.value
        best, places = BestDocuments(n_items, most), np.full(n_terms, -1)
        for whole in batches:
            for start in range(0, whole.num_rows, TILE_DOCUMENTS):
                batch = whole.slice(start, TILE_DOCUMENTS)
                ids, lengths = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                terms, counts = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (2, 3))
                held = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
                document = np.repeat(np.arange(len(ids)), held)
                impact = impacts(counts, np.repeat(length_damping(lengths, documents, all_terms), held))
                for tile in tiles:
                    scores = np.zeros((len(tile.rows), len(ids)), np.int64)
                    for part in tile.slices:
                        places[part.terms] = np.arange(len(part.terms))
                        at = places[terms]
                        inside = at >= 0
                        dense = np.zeros((len(part.terms), len(ids)))
                        dense[at[inside], document[inside]] = impact[inside]
                        scores += (part.matrix(len(tile.rows)) @ dense).astype(np.int64)
                        places[part.terms] = -1
                    best.add(tile.rows, scores, ids)
        items = np.repeat(np.arange(n_items), [len(s) for s in best.scores])
        columns = [items, np.concatenate(best.ids), np.concatenate(best.scores)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return counted.mapInArrow(search, "item long, doc_id long, score long")


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item: str = "text",
    most: int = BEST,
) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``most`` best documents with a score above 0.

    Equal scores rank by smaller document id (ids are whole numbers); rows that repeat an id
    are ranked each.  An item's repeated terms count once, and rows that share an item id make
    up one item.  Null texts and texts without terms match nothing.  Texts of any length are
    counted whole.  With an empty table there are no rows.
    """
    spark, kind = docs.sparkSession, items.schema[item_id].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for queries in query_blocks(items, item_id, item):
        counted = stored(term_counts(docs, doc_id, text, queries.numbers))
        documents, all_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
        if not documents:
            break
        holding = np.zeros(len(queries.numbers), np.int64)
        # One row for each term of the block.
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[row["term"]] = row["count"]
        weights = term_weights(documents, holding)
        found = best_in_tasks(counted, queries, weights, documents, all_terms, most)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"item long, item_id {kind}")
        result = result.unionByName(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return result


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

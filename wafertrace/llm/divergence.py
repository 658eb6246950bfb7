"""Quality rules: how far a document's characters and common words diverge from its language.

Every language gets two reference histograms, counted over all documents of that
language: character classes, and the words that make up a noticeable share of the
language.  A document is measured with the same histograms; the Jensen-Shannon
distance to the closest language tells prose from shouting, symbol soup, tables and
gibberish.  Short texts are noisy, so each distance only counts from a minimum length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafertrace.llm.shared import WordHashes, gram_hashes, read_table, stored, texts

#: A word is common if it makes up at least this share of its language's words.
COMMON_SHARE = 0.002
#: Words counted together before rare ones are dropped (bounds a task's memory).
COUNTED_WORDS = 2_000_000
#: Largest accepted distances, and the words from which on each of them counts.
MAX_CHARACTER_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.48
MIN_CHARACTER_WORDS = 20
MIN_WORD_WORDS = 50
#: A base rule rejects texts of fewer words, or with more than half of their words in repeated windows.
MIN_WORDS = 50
REPEAT_WINDOW = 3

WHITE = b" \t\n\r\v\f"
SYMBOLS = b"#*$%&|<>"
#: Character classes by byte: UTF-8 continuation bytes belong to no class (-1).
CLASSES = ("lower", "upper", "digit", "white", "sentence mark", "other mark", "beyond ASCII")


def class_of_byte() -> np.ndarray:
    """Class number of each byte value."""
    of = np.full(256, 5)
    of[ord("a") : ord("z") + 1] = 0
    of[ord("A") : ord("Z") + 1] = 1
    of[ord("0") : ord("9") + 1] = 2
    of[list(WHITE)] = 3
    of[list(b".,;:?'\"-")] = 4
    of[0x80:0xC0] = -1
    of[0xC0:] = 6
    return of


CLASS_OF_BYTE = class_of_byte()
CLASS_MATRIX = np.stack([CLASS_OF_BYTE == c for c in range(len(CLASSES))], axis=1).astype(np.int64)


def possible_words(docs: DataFrame, text: str, language: str) -> list[bytes]:
    """All words with at least COMMON_SHARE of the words of some language, and a few rarer ones.

    Tasks report the words with half that share of what they counted.  A common
    word's unreported rest is below half its count, so the reported sum finds it.
    At most 2 / COMMON_SHARE words pass for each language.  Which rarer ones do depends on how
    the documents are spread over tasks; :func:`exactly_common` leaves them out.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)
        total: Counter = Counter()

        def frequent(lang: str) -> pa.RecordBatch:
            least = COMMON_SHARE / 2 * total[lang]
            kept = [(w, n) for w, n in seen.pop(lang).items() if n >= least]
            names = ["lang", "word", "n", "total"]
            words, ns = [w for w, _ in kept] + [None], [n for _, n in kept] + [0]
            totals = [0] * len(kept) + [total.pop(lang)]
            return pa.record_batch(
                [pa.array([lang] * len(ns)), pa.array(words, pa.binary()), pa.array(ns, pa.int64()), pa.array(totals, pa.int64())],
                names,
            )

        for batch in batches:
            for lang, value in zip(batch.column(1).to_pylist(), texts(batch, "text"), strict=True):
                words = value.split()
                seen[lang].update(words)
                total[lang] += len(words)
                if total[lang] >= COUNTED_WORDS:
                    yield frequent(lang)
        for lang in list(seen):
            yield frequent(lang)

    rows = docs.where(F.col(language).isNotNull()).select(F.col(text).alias("text"), F.col(language).alias("lang"))
    found = rows.mapInArrow(counts, "lang string, word binary, n long, total long")
    sums = stored(found.groupBy("lang", "word").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    totals = sums.where("word is null").select("lang", F.col("total").alias("of"))
    common = sums.where("word is not null").join(totals, "lang").where(F.col("n") >= COMMON_SHARE / 2 * F.col("of"))
    return sorted(bytes(r.word) for r in common.select("word").distinct().collect())


def measured(docs: DataFrame, words: list[bytes], doc_id: str, text: str, language: str) -> DataFrame:
    """Counts of each document: base measures, character classes and common words."""
    hashes = np.array([WordHashes()[w] for w in words], np.uint64)
    order = np.argsort(hashes)
    ordered = hashes[order]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for batch in batches:
            rows = []
            for value in texts(batch, "text"):
                by_byte = np.bincount(np.frombuffer(value, np.uint8), minlength=256)
                found = value.split()
                of_words = cache.of(found)
                common = np.zeros(len(words) + 1, np.int64)
                if len(words) and found:
                    at = np.searchsorted(ordered, of_words).clip(max=len(words) - 1)
                    hit = ordered[at] == of_words
                    common[:-1] = np.bincount(order[at[hit]], minlength=len(words))
                common[-1] = len(found) - common.sum()
                classes = by_byte @ CLASS_MATRIX
                lines = [x for x in value.split(b"\n") if x.strip()]
                rows.append(
                    (
                        len(found),
                        int(classes.sum() - classes[CLASSES.index("white")]),
                        int(by_byte[list(SYMBOLS)].sum()),
                        len(lines) - len(set(lines)),
                        repeated_words(of_words),
                        classes.tolist(),
                        common.tolist(),
                    )
                )
            names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "classes", "common"]
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())] * 2
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.record_batch(
                [batch.column(0), batch.column(2), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "lang", *names],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(language).cast("string").alias("lang")
    ).mapInArrow(
        measure,
        f"doc_id {kind}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, classes array<int>, common array<int>",
    )


def repeated_words(hashes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words inside windows that occur twice or more in the text, the first one included."""
    grams = gram_hashes(hashes, window)
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(grams, twice))
    covered = np.zeros(len(hashes), bool)
    for i in range(window):
        covered[starts + i] = True
    return int(covered.sum())


def references(measures: DataFrame) -> dict[str, list[np.ndarray]]:
    """The histograms of each language, summed over all its documents."""
    found = {}
    for column in ("classes", "common"):
        cells = measures.where("lang is not null").select("lang", F.posexplode(column).alias("at", "n"))
        for row in cells.groupBy("lang", "at").agg(F.sum("n").alias("n")).orderBy("lang", "at").collect():
            found.setdefault(row.lang, {"classes": [], "common": []})[column].append(row.n)
    return {lang: [np.array(h[c], float) for c in ("classes", "common")] for lang, h in found.items()}


def exactly_common(known: dict[str, list[np.ndarray]]) -> np.ndarray:
    """Which of the counted words have COMMON_SHARE of the words of some language, by all its documents."""
    common = np.any([words >= COMMON_SHARE * words.sum() for _, words in known.values()], axis=0)
    common[-1] = False  # the last cell counts all other words
    return common


def without_rare(counts: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Word counts [..., word] of the common words, then of all others together."""
    chosen = counts[..., common]
    return np.concatenate([chosen, counts.sum(axis=-1, keepdims=True) - chosen.sum(axis=-1, keepdims=True)], axis=-1)


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts to a reference histogram."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.broadcast_to(reference / max(reference.sum(), 1), p.shape)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return np.sqrt(np.clip(parts.sum(axis=1) / 2, 0, 1))


@dataclass(frozen=True)
class Limits:
    """Largest distances to a language, and the lengths in words from which they count."""

    character_distance: float = MAX_CHARACTER_DISTANCE
    word_distance: float = MAX_WORD_DISTANCE
    character_words: int = MIN_CHARACTER_WORDS
    word_words: int = MIN_WORD_WORDS


def language_divergence(
    docs: DataFrame, limits: Limits = Limits(), doc_id: str = "doc_id", text: str = "text", language: str = "lang"
) -> DataFrame:
    """One row per document: base measures, distances to the closest language, and ``diverges``.

    Documents without a language are measured like all others but add to no
    reference.  A null or empty text has no words and does not diverge.  If no
    document has a language, nothing diverges.  Repeated ids give repeated rows.
    """
    words = possible_words(docs, text, language)
    measures = stored(measured(docs, words, doc_id, text, language))
    known = references(measures)
    common = exactly_common(known) if known else None
    known = {lang: [classes, without_rare(counted, common)] for lang, (classes, counted) in known.items()}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            n_words = batch.column("n_words").to_numpy()
            far = np.zeros((2, n))
            if known and n:
                counts = [batch.column(c).flatten().to_numpy().reshape(n, -1) for c in ("classes", "common")]
                counts[1] = without_rare(counts[1], common)
                each = np.array([[distance(c, r) for c, r in zip(counts, ref, strict=True)] for ref in known.values()])
                far = np.take_along_axis(each, each.sum(axis=1).argmin(axis=0)[None, None, :], axis=0)[0]
            diverges = (far[0] > limits.character_distance) & (n_words >= limits.character_words)
            diverges |= (far[1] > limits.word_distance) & (n_words >= limits.word_words)
            columns = [batch.column(c) for c in plain]
            yield pa.record_batch([*columns, *map(pa.array, (far[0], far[1], diverges))], [*plain, "character_distance", "word_distance", "diverges"])

    plain = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kinds = ", ".join(f"{c} {measures.schema[c].dataType.simpleString()}" for c in plain)
    return measures.mapInArrow(judge, f"{kinds}, character_distance double, word_distance double, diverges boolean")


def divergence_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base measures and verdict of every document."""
    rows = language_divergence(read_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.col("diverges")).alias("kept"),
        "character_distance",
        "word_distance",
    )

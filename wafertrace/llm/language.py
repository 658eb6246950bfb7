"""Language ID with a small convolutional network over bytes.

Filters two to four bytes wide slide over a text window; each filter's strongest
response feeds a softmax over the languages.  The network learns from every window of
every labelled text, and is applied to consecutive windows of fixed length that cover
the whole text.  The windows' probabilities are averaged by length.

Learning takes two steps.  A first network is trained on few windows.  Then the labelled
texts are dealt over parts of a few megabytes; each part goes on from the first network
with all its windows, and the parts' networks are averaged by their bytes of text.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafertrace.llm.shared import free_name, read_table, texts

#: Bytes in a window, filter widths in bytes (widest first), filters of each width.
WINDOW = 256
WIDTHS = (4, 3, 2)
FILTERS = 16
#: The first network sees about this many windows of each language, one from a document, and at most this share of its texts.
FIRST_WINDOWS, FIRST_SHARE = 2_000, 0.8
EPOCHS = 8
BATCH = 64
#: Bytes of text that one part learns from, and the learning rates of the first network and the parts.
PART_BYTES = 1 << 23
FIRST_RATE, PART_RATE = 0.01, 0.003
#: Networks are averaged as whole multiples of 1 / UNIT, so that their order does not matter.
UNIT = 1 << 40
#: A labelled text whose best language is less likely than this is in none of them.
MIN_SCORE = 0.3
#: A text without a label must score as high as all but this share of labelled windows; scores are counted in SCORES steps.
LOW_SHARE, SCORES = 0.005, 1_000
#: What a text without letters is called.
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """languages; the filters; the softmax layer.

    ``tables[i][byte]`` is what a byte at offset i adds to each filter wider than i.
    """

    languages: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [*self.tables, self.weights, self.bias]

    def responses(self, at: np.ndarray) -> np.ndarray:
        """Responses [position, window, filter] to windows given as [position, window]; -inf where a filter does not fit."""
        total = self.tables[0].take(at, axis=0)
        for i, table in enumerate(self.tables[1:], 1):
            total[:-i, :, : table.shape[1]] += table.take(at[i:], axis=0)
            total[-i:, :, : table.shape[1]] = -np.inf
        return total

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = self.responses(by_position(windows)).max(axis=0)
        return softmax(np.maximum(pooled, 0) @ self.weights + self.bias)


def by_position(windows: np.ndarray) -> np.ndarray:
    return windows.T.astype(np.intp, order="C")


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def new_network(languages: list[str], rng: np.random.Generator) -> ByteNetwork:
    wider = [FILTERS * sum(w > i for w in WIDTHS) for i in range(max(WIDTHS))]
    return ByteNetwork(
        languages,
        [rng.normal(0, 0.1, (256, n)).astype(np.float32) for n in wider],
        rng.normal(0, 0.1, (wider[0], len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )


class Learner:
    """Changes a network with Adam."""

    def __init__(self, net: ByteNetwork) -> None:
        self.net, self.steps = net, 0
        self.first, self.second = ([np.zeros_like(p) for p in net.parameters()] for _ in range(2))

    def learn(self, windows: np.ndarray, truth: np.ndarray, rate: float) -> np.ndarray:
        """Take one step; returns the probabilities that the windows had before it."""
        found, gradients = backward(self.net, windows, truth)
        self.steps += 1
        rate *= np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for p, g, m, v in zip(self.net.parameters(), gradients, self.first, self.second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * m / (np.sqrt(v) + 1e-8)
        return found


def backward(net: ByteNetwork, windows: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Probabilities, and gradients of the mean cross-entropy; only a filter's strongest position gets one."""
    n, at = len(windows), by_position(windows)
    responses = net.responses(at)
    pooled = responses.max(axis=0)
    position, place = np.divmod(np.flatnonzero(responses == pooled), pooled.size)
    strongest = np.empty(pooled.size, np.intp)
    strongest[place] = position
    strongest = strongest.reshape(pooled.shape)
    active = np.maximum(pooled, 0)
    found = softmax(active @ net.weights + net.bias)
    error = found.copy()
    error[np.arange(n), truth] -= 1
    error /= n
    to_pooled = (error @ net.weights.T) * (pooled > 0)
    gradients = []
    for i, table in enumerate(net.tables):
        count = table.shape[1]
        seen = at[strongest[:, :count] + i, np.arange(n)[:, None]] * count + np.arange(count)
        total = np.bincount(seen.ravel(), to_pooled[:, :count].ravel(), table.size)
        gradients.append(total.reshape(table.shape).astype(np.float32))
    return found, [*gradients, active.T @ error, error.sum(axis=0)]


def train(windows: list[bytes], labels: list[str], languages: list[str] | None = None, seed: int = 7) -> ByteNetwork:
    """Fit a new network to labelled windows; the same windows give the same network.

    Windows are also shown cut to random lengths, so that short texts work as well.
    ``languages`` are those of the labels unless they are given, in order.
    """
    languages = languages or sorted(set(labels))
    rng = np.random.default_rng(seed)
    net = new_network(languages, rng)
    if len(languages) < 2:
        return net
    data = np.frombuffer(b"".join(w[:WINDOW].ljust(WINDOW, b"\0") for w in windows), np.uint8).reshape(-1, WINDOW)
    truth, learner = np.searchsorted(languages, labels), Learner(net)
    for _ in range(EPOCHS):
        order = rng.permutation(len(data))
        for start in range(0, len(order), BATCH):
            rows = order[start : start + BATCH]
            x = data[rows].copy()
            length = np.where(rng.random(len(rows)) < 0.5, WINDOW, rng.integers(12, WINDOW, len(rows)))
            x[np.arange(WINDOW) >= length[:, None]] = 0
            learner.learn(x, truth[rows], FIRST_RATE)
    return net


def learn_part(first: ByteNetwork, values: list[bytes], truth: list[int], fresh: list[bool]) -> tuple[ByteNetwork, np.ndarray]:
    """The network after all windows of some texts, and how many windows of the ``fresh`` texts had each score.

    A window is scored before it is learned.  Short remains of longer texts are not counted.
    """
    net = copy.deepcopy(first)
    learner, cuts = Learner(net), [text_windows(v) for v in values]
    data, lengths = (np.concatenate(c) for c in zip(*cuts, strict=True))
    owner = np.repeat(np.arange(len(values)), [len(c[1]) for c in cuts])
    labels, scores = np.array(truth)[owner], np.zeros(len(data))
    order = np.random.default_rng(len(data)).permutation(len(data))
    for start in range(0, len(order), BATCH):
        rows = order[start : start + BATCH]
        scores[rows] = learner.learn(data[rows], labels[rows], PART_RATE * (1 - start / len(order))).max(axis=1)
    counted = np.array(fresh)[owner] & (lengths >= np.minimum([len(v) for v in values], WINDOW // 2)[owner])
    return net, np.bincount((scores[counted] * SCORES).astype(np.intp).clip(0, SCORES), minlength=SCORES + 1)


def learn_parts(batches: Iterator[pa.RecordBatch], first: ByteNetwork, size: int) -> Iterator[pa.RecordBatch]:
    """For each part (the rows come sorted by part) its share in the average network, then its counts of scores."""
    rows: list[tuple] = []
    last = None

    def learned() -> pa.RecordBatch:
        values, labels, fresh = (list(c) for c in zip(*rows, strict=True))
        net, scores = learn_part(first, values, [first.languages.index(x) for x in labels], fresh)
        share = sum(map(len, values)) / size
        every = np.concatenate([p.ravel() for p in net.parameters()]).astype(np.float64)
        sums = np.concatenate([np.rint(every * share * UNIT).astype(np.int64), scores])
        return pa.record_batch([pa.array([sums], pa.list_(pa.int64()))], ["sums"])

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("part", "lang", "fresh")]
        for part, lang, fresh, value in zip(*columns, texts(batch, "text"), strict=True):
            if rows and part != last:
                yield learned()
                rows.clear()
            rows.append((value, lang, fresh))
            last = part
    if rows:
        yield learned()


def learned_network(docs: DataFrame, text: str, language: str) -> tuple[ByteNetwork, float]:
    """A network that learned from every labelled text with a letter, and the score that nearly all their windows reach.

    Texts are dealt by a hash of their whole row: copies of a text spread over the parts,
    and the result does not depend on how ``docs`` is partitioned.  The score is measured on
    the texts that the first network has not seen.
    """
    plain = [F.col(f"`{name}`") for name, kind in docs.dtypes if "<" not in kind and kind != "variant"]
    rows = docs.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(language).alias("lang"), F.col(text).alias("text"), F.xxhash64(*plain).alias("h")
    )
    counts = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("size")).collect()
    languages = sorted(r.lang for r in counts)
    if len(languages) < 2:
        return new_network(languages, np.random.default_rng(0)), 0.0
    shares = {r.lang: min(FIRST_SHARE if r.n >= 5 else 1.0, FIRST_WINDOWS / r.n) for r in counts}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    fresh = F.pmod("h", F.lit(1_000_003)) >= share * 1_000_003
    start = 1 + F.pmod(F.shiftright("h", 20), F.greatest(F.length("text") - WINDOW // 2, F.lit(1)))
    window = F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("window")
    chosen = rows.where(~fresh).select("lang", window, "h").orderBy("lang", "h", "window").collect()
    first = train([r.window.encode() for r in chosen], [r.lang for r in chosen], languages)

    size = sum(r["size"] for r in counts)
    part = F.pmod(F.xxhash64("h"), F.lit(-(-size // PART_BYTES))).alias("part")
    dealt = rows.select(part, "h", "lang", "text", fresh.alias("fresh")).repartition("part").sortWithinPartitions("part", "h", "text")
    sums = dealt.mapInArrow(lambda batches: learn_parts(batches, first, size), "sums array<long>")
    total = sums.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect()
    values = np.array([r.value for r in sorted(total)])
    for p in first.parameters():
        p[...] = (values[: p.size] / UNIT).reshape(p.shape)
        values = values[p.size :]
    # The highest score with no more than LOW_SHARE of the windows below it.
    below = np.cumsum(values)
    return first, int(np.searchsorted(below, LOW_SHARE * below[-1], side="right")) / SCORES if below[-1] else 0.0


def predict(docs: DataFrame, net: ByteNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the mean probability of that language).

    A text that is null or has no letter, and every text if the network knows no
    language, gets ``und`` and score 0.  Columns of ``docs`` with these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    lettered = free_name(docs, "_letters")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for value, letters in zip(texts(batch, text), batch.column(lettered).to_pylist(), strict=True):
                if not letters or not net.languages:
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                mean = text_probabilities(net, value)
                best = int(mean.argmax())
                languages.append(net.languages[best])
                scores.append(min(1.0, float(mean[best])))
            columns = [batch.column(c) for c in kept]
            yield pa.record_batch([*columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [*kept, "lang_pred", "score"])

    rows = docs.select(*kept, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias(lettered))
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(apply, schema)


def in_known_language(docs: DataFrame, text: str = "text", language: str = "lang", least: float = MIN_SCORE) -> DataFrame:
    """``docs`` without the texts that have no letters or look like none of the labelled languages.

    The network learns from the documents' own labels; without any label, all documents stay.
    Texts that mix labelled languages score low as well, so a label counts for a text.  With a
    single language there is nothing to tell others from, and all texts with letters stay.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]  # none of them is a column that the prediction adds
    renamed, text, language = docs.toDF(*names), *(names[docs.columns.index(c)] for c in (text, language))
    net, limit = learned_network(renamed, text, language)
    if not net.languages:
        return docs
    found = predict(renamed, net, text)
    needed = F.when(F.col(language).isNull(), max(limit, least)).otherwise(least)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= needed)).select(*names).toDF(*docs.columns)


def text_windows(value: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Consecutive windows that cover a text, the last one filled up with zeros, and their lengths."""
    count = -(-len(value) // WINDOW)
    windows = np.frombuffer(value.ljust(count * WINDOW, b"\0"), np.uint8).reshape(count, WINDOW)
    lengths = np.full(count, WINDOW)
    lengths[-1] = len(value) - (count - 1) * WINDOW
    return windows, lengths


def text_probabilities(net: ByteNetwork, value: bytes) -> np.ndarray:
    """Probability of each language for one text, averaged over all its windows by length."""
    windows, lengths = text_windows(value)
    total = np.zeros(len(net.languages))
    for start in range(0, len(windows), BATCH):
        part = slice(start, start + BATCH)
        total += lengths[part] @ net.probabilities(windows[part])
    return total / len(value)


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    net, _ = learned_network(docs.where(~held_out), "text", "lang")
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), net).drop("text")

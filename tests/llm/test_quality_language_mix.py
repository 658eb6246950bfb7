"""Divergence from languages, language prediction, source mixing, and the whole pipeline."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from corpus import documents, pairs, white_words
from pyspark.sql import functions as F

import corpus_pipeline
from wafertrace.llm import divergence, language, mixing
from wafertrace.llm.token_files import read_blocks


def repeated(words: list[bytes]) -> int:
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(grams)
    return len({i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(3)})


def test_base_measures(spark):
    docs = documents(spark, [(950, "A #b <c>\n\n x \nA #b <c>\r\n x ", "en", "s", 0)])
    rows = divergence.language_divergence(docs).collect()
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = sorted(tuple(r[c] for c in names) for r in rows)
    want = []
    for i, text in pairs(docs):
        text, words = text or "", white_words(text)
        lines = [x for x in text.split("\n") if x.encode().split()]
        chars = len(b"".join(words).decode())
        want.append((i, len(words), chars, len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated(words)))
    assert found == sorted(want)
    assert divergence.language_divergence(docs.limit(0)).count() == 0
    assert not any(r.diverges for r in divergence.language_divergence(docs.withColumn("lang", F.lit(None).cast("string"))).collect())


def shares(counts: Counter, cells: list) -> list[float]:
    return [counts[c] / max(sum(counts.values()), 1) for c in cells]


def far(p: list[float], q: list[float]) -> float:
    """Jensen-Shannon distance by its definition."""
    parts = [x * math.log2(2 * x / (x + y)) for a, b in ((p, q), (q, p)) for x, y in zip(a, b) if x]
    return math.sqrt(max(sum(parts) / 2, 0))


def test_distances_match_their_definition_for_any_partitioning(spark, monkeypatch):
    monkeypatch.setattr(divergence, "COMMON_SHARE", 0.02)
    frequent = [("ka lo " * (i % 7) + "sun qui " * (i % 3)).strip() for i in range(40)]
    docs = documents(spark, [(1000 + i, t, "de" if i % 4 else "fr", "s", 0) for i, t in enumerate(frequent)])
    rows = [(r.doc_id, (r.text or "").encode(), r.lang) for r in docs.collect()]
    words, classes = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang in rows:
        words[lang].update(text.split())
        classes[lang].update(int(c) for c in divergence.CLASS_OF_BYTE[list(text)] if c >= 0)
    known = sorted(lang for lang in words if lang)
    common = {w for lang in known for w, n in words[lang].items() if n >= 0.02 * words[lang].total()}
    kinds, cells = [*common, None], range(len(divergence.CLASSES))

    def folded(counts: Counter) -> Counter:
        return Counter({k: counts[k] for k in common} | {None: sum(n for w, n in counts.items() if w not in common)})

    want = []
    for i, text, _ in rows:
        of_classes = Counter(int(c) for c in divergence.CLASS_OF_BYTE[list(text)] if c >= 0)
        both = [
            (far(shares(of_classes, cells), shares(classes[k], cells)), far(shares(folded(Counter(text.split())), kinds), shares(folded(words[k]), kinds)))
            for k in known
        ]
        want.append((i, *min(both, key=sum)))
    for partitions in (1, 3, 16):
        found = divergence.language_divergence(docs.repartition(partitions)).collect()
        found = sorted((r.doc_id, r.character_distance, r.word_distance) for r in found)
        assert found == [pytest.approx(w, abs=1e-6) for w in sorted(want)]


def test_junk_diverges_and_prose_stays(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = divergence.divergence_verdicts(spark, sf001).where("not base_failed").join(labels, "doc_id").collect()
    good, junk = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.99 * len(good)
    assert sum(junk) <= 0.25 * len(junk)


def test_held_out_languages_are_recognised(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language.language_of_documents(spark, sf001).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_texts_without_letters_have_no_language(spark):
    net = language.train([b"aaa bbb", b"xyz xyz"] * 20, ["a", "x"] * 20)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, "xyz " * 300)], "score int, text string")
    rows = {(r.text or "")[:4]: (r.lang_pred, r.score) for r in language.predict(docs, net).collect()}
    assert rows[""] == rows["12 %"] == ("und", 0.0)
    assert rows["xyz "][0] == "x" and rows["xyz "][1] > 0.5
    unlabelled = documents(spark).withColumn("lang", F.lit(None).cast("string"))
    assert language.in_known_language(unlabelled).count() == unlabelled.count()


def test_texts_in_a_language_that_was_not_learned_are_dropped(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    polish = "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem."
    long = docs.where(F.length("text") > 500).orderBy("doc_id").limit(40).select(-F.col("doc_id") - 10, "text", F.lit(None).cast("string"))
    mixed = docs.union(long).union(spark.createDataFrame([(-1, polish, None)], docs.schema))
    kept = {r.doc_id for r in language.in_known_language(mixed).collect()}
    lettered = {r.doc_id for r in docs.where(F.col("text").rlike(r"\p{L}")).collect()}
    assert -1 not in kept and lettered <= kept
    assert sum(i < -1 for i in kept) >= 38


def test_every_labelled_text_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "FIRST_WINDOWS", 10)
    monkeypatch.setattr(language, "PART_BYTES", 20_000)
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["lo mi", "tre", "sun dor"] if i % 2 else ["vel", "qui né", "ba"], k=80)), f"l{i % 2}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")

    def learned(rows):
        net, limit = language.learned_network(rows, "text", "lang")
        return limit, [p.tobytes() for p in net.parameters()]

    whole = learned(docs.repartition(1))
    assert learned(docs.repartition(5)) == whole
    for i in (3, 60, 121, 190):
        changed = F.when(F.col("doc_id") == i, F.concat("text", F.lit(" ka ka"))).otherwise(F.col("text"))
        assert learned(docs.withColumn("text", changed)) != whole


def targets(sizes: dict) -> dict:
    """Share all words by weight 1, 2, 3, ...; stop sources at three times their size and share again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    stopped: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in stopped)
        total = sum(weight[s] for s in order if s not in stopped)
        now = {s: 3 * sizes[s] if s in stopped else left * weight[s] / total for s in order}
        over = {s for s in order if s not in stopped and now[s] > 3 * sizes[s]}
        if not over:
            return now
        stopped |= over


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "WORDS_IN_SHARD", 500)
    monkeypatch.setattr(mixing, "DOCUMENTS_IN_BLOCK", 4)
    monkeypatch.setattr(mixing, "BLOCKS_IN_STRIP", 3)
    docs = documents(spark, [(960, "tiny", None, "a", 0), (961, None, None, "null text", 0)])
    sizes: Counter = Counter()
    for r in docs.collect():
        sizes[r.source] += len(white_words(r.text))
    plan = mixing.mixing_plan(docs, F.struct("doc_id", "source"))[0].collect()
    assert sorted(r.content.doc_id for r in plan) == sorted(i for i, _ in pairs(docs))
    want, taken = targets(sizes), Counter()
    for r in plan:
        words = sum(d.words for d in r.draws)
        assert words <= 3 * r.size and r.source_size == sizes[r.content.source]
        assert r.target == pytest.approx(want[r.content.source])
        taken[r.content.source] += words
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert len({d.shard for r in plan for d in r.draws}) > 4

    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.source for r in mixed.collect() for _ in white_words(r.text)) == +taken
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_quotas_add_up_at_every_node(spark):
    drawn = {1: 1000, 2: 37, 3: 0, 4: 1}
    quotas = spark.createDataFrame(list(drawn.items()), "number int, n long")
    above = {0: drawn}
    for levels in range(1, 5):
        now: dict = defaultdict(dict)
        for shard, number, n in mixing.split_quotas(quotas, levels).collect():
            now[shard][number] = n
        assert sorted(now) == list(range(2**levels)) and all(n >= 0 for node in now.values() for n in node.values())
        for shard, node in above.items():
            left, right = now[2 * shard], now[2 * shard + 1]
            assert {s: left[s] + right[s] for s in drawn} == node
            assert sum(left.values()) - sum(right.values()) in (0, 1)
        above = now


def test_draws_follow_the_hypergeometric_law(spark):
    total, own, taken, steps = 30, 11, 13, 4000
    chance = ((F.col("id") + 0.5) / steps).alias("chance")
    numbers = [F.lit(n).cast("long") for n in (total, own, taken)]
    rows = spark.range(steps).select(mixing.hypergeometric(chance, *numbers).alias("x")).groupBy("x").count().collect()
    found = {r["x"]: r["count"] / steps for r in rows}
    for x in range(own + 1):
        want = math.comb(own, x) * math.comb(total - own, taken - x) / math.comb(total, taken)
        assert found.get(x, 0) == pytest.approx(want, abs=2 / steps)
    large = [F.lit(n).cast("long") for n in (10**9, 4 * 10**8, 5 * 10**8)]
    middle = spark.range(1).select(mixing.hypergeometric(F.lit(0.5), *large)).first()[0]
    assert abs(middle - 2 * 10**8) <= 1


def test_pipeline_runs_all_stages(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    known = {r.doc_id for r in docs.select("doc_id").collect()}
    rows = read_blocks(corpus_pipeline.run(spark, sf0001)).collect()
    assert len(rows) > 50 and {r.doc_id for r in rows} <= known

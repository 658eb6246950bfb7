"""The matrix search against a direct reading of the score."""

from __future__ import annotations

import math
import random
import re

import pytest
from corpus import documents, pairs, words

from wafertrace.llm import lexical_search
from wafertrace.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(CAPITALS))


def ranked(docs: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    """Every (item, rank, document, score), worked out document by document."""
    held = [(i, t) for i, text in docs if (t := terms(text))]
    n_all, l_all = len(held), sum(len(t) for _, t in held)
    found = []
    for item, text in items:
        scores = []
        for doc, t in held:
            m = 100 - 50 + 50 * len(t) * n_all // l_all
            score = 0
            for term in set(terms(text)):
                tf, df = t.count(term), sum(term in other for _, other in held)
                if tf:
                    score += math.floor(1000 * math.log((2 * n_all + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most])]
    return sorted(found)


@pytest.mark.parametrize(("tile_terms", "most"), [(2048, 50), (7, 3)])
def test_ranks_and_scores_match_a_direct_reading(spark, monkeypatch, tile_terms, most):
    monkeypatch.setattr(lexical_search, "TILE_TERMS", tile_terms)
    rng = random.Random(5)
    docs = documents(spark, [(900 + i, "Né-QUI dor7 ÉTÉ ka", None, None, 0) for i in range(20)])
    items = [(i, " ".join(words(rng, 12))) for i in range(5)]
    items += [(10, "ka KA né"), (11, "été"), (12, None), (13, "?!"), (14, "nowhere"), (15, "dor7, ka;lo" + " sun" * 3)]
    found = best_documents(docs, spark.createDataFrame([*items, items[0]], "item_id long, text string"), most=most)
    assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect()) == ranked(pairs(docs), items, most)


def test_empty_tables_and_blocks_of_items(spark, monkeypatch):
    docs = documents(spark)
    items = spark.createDataFrame([(i, f"ka {w}") for i, w in enumerate(("lo", "mi", "tre"))], "item_id long, text string")
    whole = sorted(map(tuple, best_documents(docs, items).collect()))
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 5)
    assert sorted(map(tuple, best_documents(docs, items).collect())) == whole and whole
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0

"""Near duplicates, benchmark copies and the graph components behind them."""

from __future__ import annotations

import random

import pytest
from corpus import documents, pairs, white_words, words

from wafertrace.llm.components import components
from wafertrace.llm.contamination import contaminated_passages, without_contamination
from wafertrace.llm.near_duplicates import one_of_each, similarity_classes


def test_components_of_paths_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    random.Random(2).shuffle(edges)
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)} | {201: 200, 202: 200}


def similar_sets(docs: list[tuple]) -> list[frozenset]:
    sets = []
    for _, text in docs:
        w = white_words(text)
        sets.append(frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset())
    return sets


def test_links_and_classes_match_all_pairs(spark):
    docs = documents(spark)
    rows = pairs(docs)
    sets = similar_sets(rows)
    root, links = list(range(len(rows))), [0] * len(rows)
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    members, nodes = similarity_classes(docs)
    found = members.join(nodes, "node", "left").select("doc_id", "class_id", "n_links").collect()
    want = sorted((rows[i][0], least[root[i]], links[i]) for i in range(len(rows)) if sets[i])
    assert sorted(map(tuple, (r for r in found if r.class_id is not None))) == want

    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    wordless = [r[0] for r, s in zip(rows, sets) if not s]
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*{c for _, c, _ in want}, *wordless])


def test_edited_benchmark_copies_are_found_and_clean_documents_stay(spark):
    rng = random.Random(9)
    item, other = words(rng, 40), words(rng, 40)
    edited = [w for i, w in enumerate(item) if i % 13] + ["added"]
    edited[20] = "replaced"
    around = words(rng, 30)
    extra = [
        (900, " ".join([*around, *item, *around]), None, None, 0),
        (901, " ".join([*around, *edited]).upper() + "!", None, None, 0),
        (902, " ".join([*around, *item[:8], *around]), None, None, 0),
    ]
    docs = documents(spark, extra)
    items = [(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, ""), (5, "ka lo"), (1, " ".join(item))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in contaminated_passages(docs, benchmark).collect()}
    assert set(found) == {(900, 1), (901, 1)}
    assert found[900, 1].similarity == 1 and (found[900, 1].first_word, found[900, 1].end_word) == (30, 70)
    kept = without_contamination(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, _ in pairs(docs) if i not in (900, 901))
    assert contaminated_passages(docs, benchmark.limit(0)).count() == 0
    assert contaminated_passages(docs.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("every", [3, 5])
@pytest.mark.parametrize("verbatim_copies", [0, 1])
def test_copies_with_many_replaced_words_are_found(spark, every, verbatim_copies):
    rng = random.Random(11)
    item = words(rng, 41)
    edited = [f"new{i}" if i % every == every - 1 else w for i, w in enumerate(item)]
    extra = [(900, " ".join([*words(rng, 30), *edited, *words(rng, 30)]), None, None, 0)]
    extra += [(901, " ".join(item), None, None, 0)] * verbatim_copies
    docs = documents(spark, extra)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    copies = {900, 901} if verbatim_copies else {900}
    assert {r.doc_id for r in contaminated_passages(docs, benchmark).collect()} == copies
    assert {i for i, _ in pairs(docs)} - {r.doc_id for r in without_contamination(docs, benchmark).collect()} == copies


def test_short_benchmark_items_match_as_whole_word_runs(spark):
    extra = [
        (900, "So: who wrote this long book? And who wrote this long book", None, None, 0),
        (901, "who wrote this very long book", None, None, 0),
        (902, "this long bookshelf", None, None, 0),
        (903, "This long book", None, None, 0),
    ]
    docs = documents(spark, extra)
    benchmark = spark.createDataFrame([(1, "Who wrote this long book?"), (2, "this long book")], "item_id long, text string")
    found = sorted(tuple(r) for r in contaminated_passages(docs, benchmark).collect())
    assert found == [(900, 1, 1.0, 1, 6), (900, 2, 1.0, 3, 6), (903, 2, 1.0, 0, 3)]
    assert {i for i, _ in pairs(docs)} - {r.doc_id for r in without_contamination(docs, benchmark).collect()} == {900, 903}

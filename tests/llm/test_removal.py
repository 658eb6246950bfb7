"""Repeated bytes, word passages and lines against direct readings of their rules."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from corpus import documents, pairs, white_words

from wafertrace.llm import near_lines, repeated_bytes, repeated_phrases
from wafertrace.llm.run_index import RunIndex


def test_index_finds_every_longest_match():
    rng = random.Random(3)
    for trial in range(60):
        texts = [bytes(rng.choices(b"ab\0", k=rng.randint(0, 25))) for _ in range(rng.randint(1, 5))]
        texts += texts[:2] if trial % 3 == 0 else []
        index = RunIndex(texts)
        found = index.matching_statistics()
        places = [(i, j) for i, t in enumerate(texts) for j in range(len(t))]
        for i, j in places:
            longest = 0
            for a, b in places:
                n = 0
                while (a, b) != (i, j) and texts[i][j + n : j + n + 1] == texts[a][b + n : b + n + 1] != b"":
                    n += 1
                longest = max(longest, n)
            assert found[index.starts[i] + j] == longest


def kept_bytes(docs: list[tuple], length: int) -> list[tuple]:
    texts = [(i, (t or "").encode()) for i, t in docs]
    counts = Counter(t[s : s + length] for _, t in texts for s in range(len(t) - length + 1))
    rows = []
    for i, t in texts:
        covered = [False] * len(t)
        for s in range(len(t) - length + 1):
            if counts[t[s : s + length]] > 1:
                covered[s : s + length] = [True] * length
        spans = sum(c and not (k and covered[k - 1]) for k, c in enumerate(covered))
        rows.append((i, len(t), sum(covered), spans, bytes(b for b, c in zip(t, covered) if not c)))
    return sorted(rows)


@pytest.mark.parametrize("most", [8_000, 1])
def test_repeated_bytes(spark, monkeypatch, most):
    """Also with every anchor group treated as too large for an index."""
    monkeypatch.setattr(repeated_bytes, "INDEX_SEGMENTS", most)
    docs = documents(spark)
    found = repeated_bytes.without_repeated_bytes(docs, 100).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in found) == kept_bytes(pairs(docs), 100)


def kept_words(docs: list[tuple], window: int = repeated_phrases.WINDOW) -> list[tuple]:
    first, rows = {}, []
    for i, text in sorted(docs, key=lambda r: r[0]):
        words = white_words(text)
        covered = [False] * len(words)
        for s in range(len(words) - window + 1):
            if first.setdefault(tuple(words[s : s + window]), (i, s)) != (i, s):
                covered[s : s + window] = [True] * window
        rows.append((i, len(words), sum(covered), b" ".join(w for w, c in zip(words, covered) if not c).decode()))
    return sorted(rows)


@pytest.mark.parametrize("most", [8_000, 1])
def test_repeated_phrases(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_phrases, "SHARD_SEGMENTS", most)
    docs = documents(spark)
    assert sorted(map(tuple, repeated_phrases.without_repeated_phrases(docs).collect())) == kept_words(pairs(docs))


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or len(a) < near_lines.MIN_CHARS:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :]


def test_near_lines(spark):
    rng = random.Random(5)
    bases = ["".join(rng.choices("abé ", k=rng.choice([9, 10, 16, 17, 33, 129]))) for _ in range(25)]
    texts = [None, "", "\n \n", "a\na"]
    for _ in range(60):
        lines = []
        for _ in range(4):
            line = rng.choice(bases)
            for _ in range(rng.choice([0, 1, 1, 2])):
                at, new = rng.randint(0, len(line)), rng.choice(["x", "", "xy"])
                line = line[:at] + new + line[at + (new != "xy") :]
            lines.append(line)
        texts.append("\n".join(lines))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want, seen = {}, []
    for i, text in enumerate(texts):
        for at, line in enumerate((text or "").split("\n")):
            if line.encode().split():
                want[i, at] = any(line == s or one_edit(line, s) for s in seen)
                seen.append(line)
    assert {(r.doc_id, r.at): r.removed for r in near_lines.repeated_lines(docs).collect()} == want


@pytest.mark.parametrize(
    "operator", [repeated_bytes.without_repeated_bytes, repeated_phrases.without_repeated_phrases, near_lines.repeated_lines]
)
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(documents(spark).limit(0)).count() == 0

"""Small made-up corpora with the rows that trip text jobs, and plain restatements of the rules."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi tre sun dor vel qui ba né".split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def documents(spark: SparkSession, extra: list[tuple] = (), seed: int = 1) -> DataFrame:
    """Texts with exact, partial and edited copies; null, empty and blank ones; a long one; a repeated row.

    Columns whose names operators may use themselves ride along.
    """
    rng = random.Random(seed)
    texts = [" ".join(words(rng, rng.randint(3, 160))) for _ in range(30)]
    passage = " ".join(words(rng, 90))
    texts += [texts[0], texts[1], f"{texts[2]} {passage} {texts[3]}", f"{passage}\n{texts[4]}", f"{texts[5]} {passage}"]
    for base in texts[6:12]:
        changed = base.split()
        changed[rng.randrange(len(changed))] = "edited"
        texts.append(" ".join(changed))
    texts += [None, "", " \n\t ", "ka", "ka lo mi " * 200, " ".join(words(rng, 4000))]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, i) for i, t in enumerate(texts)]
    rows += [rows[3], *extra]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int").repartition(3)


def pairs(df: DataFrame) -> list[tuple[int, str | None]]:
    return [(r.doc_id, r.text) for r in df.collect()]


def white_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()

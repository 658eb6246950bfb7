"""Mixing sources to target weights by a splitting tree over exact block quotas.

Sources share the corpus by weight, and none is repeated more often than a cap allows.
Each source is dealt at random into blocks of documents; how many of its blocks the mix
draws follows exactly from its target.  A binary tree then splits these quotas among the
output shards: at each node half of all blocks go left, and how many of them come from each
source is drawn from the multivariate hypergeometric law, as if all blocks had been
shuffled.  The tree holds only numbers, one for each node and source.  Each shard takes its
own run of every source's blocks and is shuffled locally.

Everything is DataFrame functions; only the table of sources is ever ranked as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wafertrace.llm.shared import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
WHITE = r"[\x20\x09-\x0D]*"
#: Sources in code-point order weigh 1, 2, 3, 1, 2, 3, ...
WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MAX_REPEATS = 3
DOCUMENTS_IN_BLOCK = 1024
BLOCKS_IN_STRIP = 4096
WORDS_IN_SHARD = 16_000_000
SEED = 20


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``number`` and ``target`` to one row per source (source, documents, words).

    All words are shared by weight.  A source whose share is over MAX_REPEATS times its
    size stops there and the others share the excess.  In the order of size per weight,
    the stopped sources come first, so one pass of running sums finds the common level.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").cast("binary").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("number") - 1) % len(WEIGHTS) + 1)
    most = MAX_REPEATS * F.col("words")
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("words").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    rows = sizes.withColumn("number", number).withColumn("weight", weight).withColumn("most", most)
    rows = rows.withColumn("level", level)
    free = F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))
    rows = rows.withColumn("common", F.first(free, ignorenulls=True).over(every))
    share = F.coalesce(F.col("common") * F.col("weight"), F.col("most"))
    return rows.select("source", "documents", "words", "number", F.least(share, F.col("most")).cast("double").alias("target"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def hypergeometric(chance: Column, total: Column, own: Column, taken: Column) -> Column:
    """How many of ``taken`` blocks out of ``total`` are among the ``own`` ones of a source.

    ``chance`` (0 to 1) picks the number by its distribution function.  Numbers over nine
    standard deviations from the mean are left out; their probability is below rounding.
    """
    share = own / total
    mean = taken * share
    reach = 9 * F.sqrt(mean * (1 - share) * (total - taken) / F.greatest(total - 1, F.lit(1))) + 9
    low = F.greatest(F.lit(0), taken + own - total, F.floor(mean - reach)).cast("long")
    high = F.least(own, taken, F.ceil(mean + reach)).cast("long")

    def pick(numbers: Column) -> Column:
        def step(x: Column) -> Column:
            """Probability of x + 1 over that of x."""
            return (own - x).cast("double") * (taken - x) / ((x + 1).cast("double") * (total - own - taken + x + 1))

        def add(state: Column, x: Column) -> Column:
            return F.struct((state["p"] * step(x)).alias("p"), (state["sum"] + state["p"]).alias("sum"))

        start = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"))
        whole = F.aggregate(numbers, start, add, lambda state: state["sum"])

        def passed(bound: Column) -> Column:
            def count(state: Column, x: Column) -> Column:
                now = add(state, x)
                return F.struct(now["p"].alias("p"), now["sum"].alias("sum"), (state["n"] + (now["sum"] <= bound).cast("long")).alias("n"))

            begin = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("n"))
            return F.aggregate(numbers, begin, count, lambda state: state["n"])

        return F.least(F.element_at(numbers, 1) + _let(whole * chance, passed), F.element_at(numbers, -1))

    return _let(F.sequence(low, high), pick)


QUOTAS = "array<struct<number:int,n:bigint>>"


def split_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """Split the blocks drawn from each source (number, n) among 2**levels shards: (shard, number, n).

    A node of the tree is one row with the quotas of all sources.
    """
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct(F.col("number").cast("int").alias("number"), F.col("n").cast("long").alias("n")))).alias("quotas"))
    nodes = nodes.select(F.lit(0).alias("shard"), "quotas")

    def total(column: str) -> Column:
        return F.aggregate(column, F.lit(0).cast("long"), lambda a, x: a + x["n"])

    def draw(level: int) -> Callable[[Column, Column], Column]:
        """One source's part of the left half; the state tells how many blocks are left to take, and of how many."""

        def add(state: Column, source: Column) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(F.lit(SEED + level), "shard", source["number"]), 11)
            drawn = hypergeometric(bits / F.lit(2.0**53), state["total"], source["n"], state["taken"])
            return _let(
                F.when(source["n"] > 0, drawn).otherwise(0).cast("long"),
                lambda n: F.struct(
                    (state["total"] - source["n"]).alias("total"),
                    (state["taken"] - n).alias("taken"),
                    F.concat(state["left"], F.array(F.struct(source["number"].alias("number"), n.alias("n")))).alias("left"),
                ),
            )

        return add

    for level in range(levels):
        whole = nodes.withColumn("total", total("quotas"))
        start = F.struct("total", F.floor((F.col("total") + 1) / 2).cast("long").alias("taken"), F.array().cast(QUOTAS).alias("left"))
        halves = whole.select("shard", "quotas", F.aggregate("quotas", start, draw(level), lambda state: state["left"]).alias("left"))
        rest = F.zip_with("quotas", "left", lambda q, x: F.struct(q["number"].alias("number"), (q["n"] - x["n"]).alias("n")))
        pair = F.array(
            F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("quotas")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"), rest.alias("quotas")),
        )
        nodes = halves.select(F.inline(pair))
        if level % 8 == 7:  # the tree has grown enough to be spread over the tasks
            nodes = nodes.repartition("shard")
    return nodes.select("shard", F.inline("quotas"))


def mixing_plan(
    docs: DataFrame, content: Column, source: str = "source", text: str = "text", doc_id: str = "doc_id"
) -> tuple[DataFrame, int]:
    """One row per document: ``content``, size, source_size, target and draws; and the number of shards.

    ``draws`` lists how often the mix takes the document: the shard, and the number of
    its words.  That number is the size, except for at most one document of each source,
    which is cut where the source's target is reached.  Null texts have size 0 and are
    never drawn; a null source is a source of its own.  Repeated rows count as further
    documents.  The same table gives the same plan on every run.
    """
    rows = stored(
        docs.select(
            content.alias("content"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(SEED), F.col(doc_id), F.col(text)).alias("order"),
        )
    )
    sizes = rows.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("words"))
    sources = stored(source_targets(sizes))
    total = sources.agg(F.sum("words")).first()[0] or 0
    levels = (total // WORDS_IN_SHARD).bit_length()

    quota = F.round("target").cast("long")
    known = sources.select(
        F.col("source").alias("of"),
        "number",
        F.col("words").alias("source_size"),
        "target",
        F.ceil(F.col("documents") / DOCUMENTS_IN_BLOCK).alias("n_blocks"),
        F.when(F.col("words") > 0, F.floor(quota / F.col("words"))).otherwise(0).alias("whole"),
        F.when(F.col("words") > 0, quota % F.col("words")).otherwise(0).alias("rest"),
    )
    placed = rows.join(known, F.col("source").eqNullSafe(F.col("of"))).withColumn("block", F.pmod("order", "n_blocks"))

    # Whole rounds take every block; the last round takes blocks from the first on until the rest is reached.
    # Running sums over strips of blocks, then inside each strip, keep every task small.
    blocks = stored(placed.groupBy("number", "block", "rest").agg(F.sum("size").alias("words")).withColumn("strip", F.floor(F.col("block") / BLOCKS_IN_STRIP)))
    strips = blocks.groupBy("number", "strip").agg(F.sum("words").alias("words"))
    before = Window.partitionBy("number").orderBy("strip").rowsBetween(Window.unboundedPreceding, -1)
    strips = strips.select("number", "strip", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier"))
    before = Window.partitionBy("number", "strip").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    words = F.col("earlier") + F.coalesce(F.sum("words").over(before), F.lit(0))
    blocks = stored(blocks.join(strips, ["number", "strip"]).select("number", "block", "rest", words.alias("before")))
    last = blocks.where("before < rest").groupBy("number").agg((F.max("block") + 1).alias("last"))

    # The blocks drawn from a source are numbered round by round; each shard takes a run of them.
    drawn = known.join(last, "number", "left").select(
        "number", "n_blocks", (F.col("whole") * F.col("n_blocks") + F.coalesce("last", F.lit(0))).alias("n")
    )
    quotas = stored(split_quotas(drawn, levels)).where("n > 0")
    shards_before = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n").over(shards_before), F.lit(0))
    runs = quotas.select("number", "shard", "n", start.alias("start")).join(drawn.select("number", "n_blocks"), "number")
    places = runs.select("number", "shard", "n_blocks", F.explode(F.expr("sequence(start, start + n - 1)")).alias("place"))
    shards = places.groupBy("number", (F.col("place") % F.col("n_blocks")).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct((F.floor(F.col("place") / F.col("n_blocks")) + 1).alias("round"), "shard"))).alias("rounds")
    )
    shards = blocks.select("number", "block", "before").join(shards, ["number", "block"], "left")

    inside = Window.partitionBy("number", "block").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(shards, ["number", "block"])
    left = F.greatest(F.lit(0), F.col("rest") - F.col("before") - F.col("inside"))

    def draw(x: Column) -> Column:
        words = F.when(x["round"] <= F.col("whole"), F.col("size")).otherwise(F.least(F.col("size"), left))
        return F.struct(x["shard"].alias("shard"), words.cast("long").alias("words"))

    draws = F.transform("rounds", draw)
    draws = F.filter(F.coalesce(draws, F.array().cast("array<struct<shard:int,words:bigint>>")), lambda x: x["words"] > 0)
    return placed.select("content", "size", "source_size", "target", draws.alias("draws")), 2**levels


def mixed_documents(docs: DataFrame, source: str = "source", text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated as drawn, one shard per partition in random order."""
    plan, shards = mixing_plan(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns)), source, text, doc_id)
    drawn = plan.select("content", "size", F.posexplode("draws").alias("again", "draw"))
    whole = F.col(f"content.`{text}`")
    start = F.array_join(F.slice(F.regexp_extract_all(whole, F.lit(WHITE + WORD), F.lit(0)), F.lit(1), F.col("draw.words").cast("int")), "")
    cut = F.when(F.col("draw.words") < F.col("size"), start).otherwise(whole)
    shuffled = drawn.withColumn("order", F.xxhash64(f"content.`{doc_id}`", "again", F.lit(SEED)))
    shuffled = shuffled.repartitionById(shards, F.col("draw.shard")).sortWithinPartitions("draw.shard", "order")
    return shuffled.select(*(cut.alias(c) if c == text else F.col(f"content.`{c}`").alias(c) for c in docs.columns))


def words_taken(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, and into which shards they go."""
    plan, _ = mixing_plan(read_table(spark, tables_dir, "documents"), F.col("doc_id"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"])
    return plan.select(F.col("content").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), F.transform("draws", lambda draw: draw["shard"]).alias("shards"))

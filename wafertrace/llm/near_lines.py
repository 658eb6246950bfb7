"""Line dedup by a deletion-neighbourhood join: lines within one edit of an earlier line are removed.

Two strings are one edit apart if they become equal once the edited letter is deleted, so
equal hashes of all such variants find every pair.  A variant for each letter would be far
too many for long lines.  Here a variant first leaves out a whole piece of the line (two to
four pieces cover it); lines that share such a variant differ only inside that piece, and
the search goes on with the pieces alone, which shrink to a half or less each time.  Only
pieces of a few letters are deleted letter by letter.  There, sharing a variant proves the
edit distance, and the earliest line of a variant is found by an aggregation, without pairs.

Everything is DataFrame functions, and no variant's lines ever gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafertrace.functions.membership import mark_possible_members
from wafertrace.llm.shared import read_table, stored

#: Shorter lines are only removed if they are equal to an earlier one.
MIN_CHARS = 10
#: Pieces up to this length are deleted letter by letter.
SHORT = 8


def piece_variants(longer: bool) -> str:
    """SQL: (variant hash, piece left out) of the string s in group g, one for each piece.

    The piece size follows from the length of the shorter string of a pair.  A string
    stands for the longer one too: then one more letter is left out.
    """
    extra = int(longer)
    length = f"(n - {extra})"
    size = f"shiftleft(1, greatest(length(bin({length} - 1)) - 2, 0))"
    return f"""transform(sequence(0, cast(ceil({length} / {size}) as int) - 1), j -> struct(
        xxhash64(g, j, {size}, substring(s, 1, j * {size}), '/', substring(s, (j + 1) * {size} + 1 + {extra}, n)) as g,
        substring(s, j * {size} + 1, {size} + {extra}) as s))"""


ALL_PIECES = f"concat({piece_variants(False)}, {piece_variants(True)})"

#: SQL: variants of a short string. ``role`` tells what a shared variant means: 'letter' strings differ
#: in one place; a 'whole' string equals a 'longer' one without one letter.
LETTER_VARIANTS = """concat(
    array(struct(xxhash64(g, s) as v, 'whole' as role)),
    if(n = 0, array(), transform(sequence(1, n), i -> struct(
        xxhash64(g, concat(substring(s, 1, i - 1), substring(s, i + 1, n))) as v, 'longer' as role))),
    if(n = 0, array(), transform(sequence(1, n), i -> struct(
        xxhash64(g, i, substring(s, 1, i - 1), '/', substring(s, i + 1, n)) as v, 'letter' as role))))"""


def shared_variants(rows: DataFrame) -> DataFrame:
    """The groups that hold at least two different lines."""
    groups = rows.groupBy("g").agg(F.min("line").alias("least"), F.max("line").alias("most"))
    return groups.where("least <> most").select("g")


def near_earlier_lines(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """The lines (by hash) that are one edit away from a line that starts earlier.

    ``lines`` has (line, first) for each different line; ``texts`` has (line, s) for every
    line at least once.
    """
    start = texts.select("line", "s", F.lit(0).cast("long").alias("g"), F.char_length("s").alias("n")).where(F.col("n") >= MIN_CHARS)
    hashes = start.select("line", F.explode(F.expr(f"transform({ALL_PIECES}, x -> x.g)")).alias("g"))
    shared = stored(shared_variants(hashes))
    near = stored(hashes.join(shared, "g", "left_semi").select("line").distinct())
    # Texts are long: those that surely share nothing are dropped before any is moved.
    found = mark_possible_members(start, near, ["line"], "possible").where("possible")
    found = found.select(*start.columns).join(near, "line", "left_semi").dropDuplicates(["line"])
    # A pair's lengths differ by one letter at most, so strings of SHORT + 1 letters go both ways.
    short = lines.select(F.lit(0).cast("long").alias("g"), F.lit("").alias("s"), "line", F.lit(0).alias("n")).limit(0)
    while not found.isEmpty():
        pieces = stored(found.select("line", F.inline(F.expr(ALL_PIECES))).withColumn("n", F.char_length("s")))
        pieces = stored(pieces.join(shared_variants(pieces), "g", "left_semi"))
        short = short.unionByName(pieces.where(F.col("n") <= SHORT + 1))
        found = pieces.where(F.col("n") > SHORT)
    variants = stored(short.join(lines, "line").select("line", "first", F.inline(F.expr(LETTER_VARIANTS))))
    least = {role: F.min(F.when(F.col("role") == role, F.col("first"))).alias(f"{role}_first") for role in ("letter", "whole", "longer")}
    earliest = variants.groupBy("v").agg(*least.values())
    earlier = (
        F.when(F.col("role") == "letter", F.col("letter_first"))
        .when(F.col("role") == "whole", F.col("longer_first"))
        .otherwise(F.col("whole_first"))
    )
    return variants.join(earliest, "v").where(earlier < F.col("first")).select("line").distinct()


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, at, line, removed) for each line with a letter or mark; ``at`` counts from 0.

    A line is removed if a line before it, in the order of document ids (null first) and
    places, is equal or one edit away: one letter added, missing or replaced.  Blank lines
    and null texts give no rows.  Rows with equal ids count as copies at the same places,
    of which the equal ones stay or go together.
    """
    placed = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("at", "s"))
    placed = placed.where(F.col("s").rlike(r"[^\x20\x09-\x0D]")).withColumn("line", F.xxhash64("s"))
    places = stored(placed.select("doc_id", "at", "line"))
    lines = stored(places.groupBy("line").agg(F.min(F.struct("doc_id", "at")).alias("first")))
    near = near_earlier_lines(lines, placed.select("line", "s")).withColumn("near", F.lit(True))
    marked = places.join(lines.join(near, "line", "left"), "line")
    removed = F.coalesce("near", F.lit(False)) | ~F.struct("doc_id", "at").eqNullSafe(F.col("first"))
    return marked.select("doc_id", "at", "line", removed.alias("removed"))


def repeated_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document, and which of them repeat an earlier line but for one edit."""
    docs = read_table(spark, tables_dir, "documents")
    lines = repeated_lines(docs).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sort_array(F.collect_list(F.when(F.col("removed"), F.col("at")))).alias("removed_lines"),
    )
    return docs.select("doc_id").join(lines, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed_lines"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
    )

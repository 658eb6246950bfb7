"""A first test of membership in a large set, by a broadcast of fixed size.

The hashes of the members set bits of a bitmap.  It is sent to every task as a table of
64-bit words, so its size has a bound whatever the size of the set.  A row whose bit is
unset is no member; a row whose bit is set may be one, and an exact join of those few rows
decides.  The larger the set, the more rows pass, but the outcome never changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap: at most about a million words.
BITS = 1 << 26


def _bit(columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BITS))


def mark_possible_members(df: DataFrame, members: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Add the boolean ``name``: false only if no row of ``members`` equals the row in ``columns``."""
    bits = members.select(_bit(columns).alias("_bit"))
    words = bits.groupBy(F.shiftright("_bit", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_bit & 63 as int))")).alias("_bits")
    )
    placed = df.withColumn("_bit", _bit(columns)).withColumn("_word", F.shiftright("_bit", 6))
    set_ = F.coalesce(F.expr("shiftright(_bits, cast(_bit & 63 as int)) & 1"), F.lit(0)) == 1
    return placed.join(F.broadcast(words), "_word", "left").withColumn(name, set_).drop("_word", "_bit", "_bits")

"""Exact and approximate quantiles of grouped values.

Exact quantiles use linear interpolation between order statistics: for n values
sorted as x0..x(n-1), quantile p lies at h = (n - 1) * p and equals
x[floor h] + (h - floor h) * (x[floor h + 1] - x[floor h]).

The order statistics are found without sorting the values.  The range of values that holds a
wanted rank is split at a few pivots near it, and one counting pass tells which part holds the
rank.  Each split leaves some thousandths of the values, so a few passes narrow any number of
them down to what one task can hold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A range with at most this many values is put in order by one task.
VALUES_IN_ORDER = 100_000
#: Accuracy of the pivots, and how far (as a share of a range) the outer ones lie from a wanted rank.
PIVOT_ACCURACY = 10_000
PIVOT_DISTANCE = 2 / PIVOT_ACCURACY


def quantile_column(p: float) -> str:
    return f"q_{int(round(p * 10000)):05d}"


@dataclass
class ValueRange:
    """The values of a group between two others (neither included; None: no bound), and the ranks wanted of them."""

    group: object
    low: float | None
    high: float | None
    before: int
    count: int
    ranks: list[int]
    pivots: list[float] = field(default_factory=list)

    def pivot_shares(self) -> list[float]:
        shares = {(r - self.before) / self.count + d for r in self.ranks for d in (-PIVOT_DISTANCE, 0, PIVOT_DISTANCE)}
        return sorted(min(max(s, 0.0), 1.0) for s in shares)

    def parts(self, counts: dict[int, int]) -> tuple[dict[int, float], list[ValueRange]]:
        """The values of the ranks that fall on a pivot, and smaller ranges for the others.

        ``counts`` counts the values between pivots (even numbers) and equal to one (odd numbers).
        """
        found, smaller, before = {}, [], self.before
        bounds = [self.low, *self.pivots, self.high]
        for part in range(2 * len(self.pivots) + 1):
            count = counts.get(part, 0)
            ranks = [r for r in self.ranks if before <= r < before + count]
            if ranks and part % 2:
                found |= dict.fromkeys(ranks, self.pivots[part // 2])
            elif ranks:
                smaller.append(ValueRange(self.group, bounds[part // 2], bounds[part // 2 + 1], before, count, ranks))
            before += count
        return found, smaller


def _in_ranges(values: DataFrame, ranges: Sequence[ValueRange]) -> DataFrame:
    """(range, value, pivots, shares): the values of each range, by its number.  There are a few ranges for each group."""
    kind = values.schema["group"].dataType.simpleString()
    rows = [(i, r.group, r.low, r.high, r.pivots, r.pivot_shares()) for i, r in enumerate(ranges)]
    schema = f"range int, group {kind}, low double, high double, pivots array<double>, shares array<double>"
    table = F.broadcast(values.sparkSession.createDataFrame(rows, schema))
    value = F.col("value")
    inside = (F.col("low").isNull() | (value > F.col("low"))) & (F.col("high").isNull() | (value < F.col("high")))
    return values.join(table, "group").where(inside).select("range", "value", "pivots", "shares")


def _split(values: DataFrame, ranges: Sequence[ValueRange]) -> list[tuple[dict[int, float], list[ValueRange]]]:
    """Split each range near its wanted ranks: :meth:`ValueRange.parts` of each."""
    steps = sorted({s for r in ranges for s in r.pivot_shares()})
    pivots = F.percentile_approx("value", F.array(*map(F.lit, steps)), PIVOT_ACCURACY)
    for row in _in_ranges(values, ranges).groupBy("range").agg(pivots.alias("pivots")).collect():
        wanted = set(ranges[row["range"]].pivot_shares())
        ranges[row["range"]].pivots = sorted({p for s, p in zip(steps, row["pivots"], strict=True) if s in wanted})
    placed = _in_ranges(values, ranges)
    smaller = F.size(F.filter("pivots", lambda p: p < F.col("value")))
    part = 2 * smaller + F.array_contains("pivots", F.col("value")).cast("int")
    counts: list[dict[int, int]] = [{} for _ in ranges]
    for row in placed.groupBy("range", part.alias("part")).count().collect():
        counts[row["range"]][row["part"]] = row["count"]
    return [r.parts(c) for r, c in zip(ranges, counts, strict=True)]


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, probs: Sequence[float], values_in_order: int = VALUES_IN_ORDER
) -> DataFrame:
    """One row per group with a value: ``group_col``, ``n`` and one column per probability.

    Null values are skipped; NaN must not occur.  Groups are few (such as sensors): their counts
    and results pass through the driver.  Column names come from :func:`quantile_column`.
    """
    values = df.where(F.col(value_col).isNotNull()).select(F.col(group_col).alias("group"), F.col(value_col).cast("double").alias("value"))
    sizes = {r["group"]: r["count"] for r in values.groupBy("group").count().collect()}
    found: dict[object, dict[int, float]] = {group: {} for group in sizes}
    wide, narrow = [], []
    for group, n in sizes.items():
        lower = {math.floor((n - 1) * p) for p in probs}
        ranks = sorted(r for r in lower | {r + 1 for r in lower} if r < n)
        (wide if n > values_in_order else narrow).append(ValueRange(group, None, None, 0, n, ranks))
    while wide:
        parts = _split(values, wide)
        for old, (known, _) in zip(wide, parts, strict=True):
            found[old.group] |= known
        smaller = [r for _, ranges in parts for r in ranges]
        wide = [r for r in smaller if r.count > values_in_order]
        narrow += [r for r in smaller if r.count <= values_in_order]
    if narrow:
        ordered = _in_ranges(values, narrow).groupBy("range").agg(F.sort_array(F.collect_list("value")).alias("ordered"))
        places = values.sparkSession.createDataFrame(
            [(i, [r - x.before for r in x.ranks]) for i, x in enumerate(narrow)], "range int, places array<int>"
        )
        picked = F.transform("places", lambda p: F.get("ordered", p))
        for row in ordered.join(F.broadcast(places), "range").select("range", picked.alias("picked")).collect():
            wanted = narrow[row["range"]]
            found[wanted.group] |= dict(zip(wanted.ranks, row["picked"], strict=True))
    rows = [(group, n, *(_between(found[group], (n - 1) * p) for p in probs)) for group, n in sizes.items()]
    kind = df.schema[group_col].dataType.simpleString()
    columns = ", ".join(f"{quantile_column(p)} double" for p in probs)
    return df.sparkSession.createDataFrame(rows, f"`{group_col}` {kind}, n long, {columns}")


def _between(ordered: dict[int, float], place: float) -> float:
    """The value at a place between two ranks."""
    low = math.floor(place)
    value = ordered[low]
    return value if low == place else value + (place - low) * (ordered[low + 1] - value)


def approx_quantiles(
    df: DataFrame, group_col: str, value_col: str, probs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Per group, values whose rank is within n / accuracy of each target rank.

    Each task keeps a bounded sketch per group and the sketches are merged, so
    memory does not grow with the data.
    """
    arr = F.percentile_approx(F.col(value_col), F.array(*[F.lit(float(p)) for p in probs]), accuracy)
    agg = df.where(F.col(value_col).isNotNull()).groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"), arr.alias("_q")
    )
    return agg.select(group_col, "n", *[F.col("_q")[i].alias(quantile_column(p)) for i, p in enumerate(probs)])

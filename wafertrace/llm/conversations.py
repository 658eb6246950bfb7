"""Repair the structure of chat conversations: faults, and the cheapest edits that restore the order of roles.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn: the initials of its roles read ``(s?(ua)+)?``.  Every turn is checked for one
fault (blank, duplicate or truncated), and the conversation is aligned with the sound ones:

===========  ====  ==========================================================
edit         cost
===========  ====  ==========================================================
K (keep)     0     a truncated turn that stays costs 1 more, also if reroled
R (rerole)   2     the turn becomes a user or assistant turn
I (insert)   2     a user or assistant turn without text
D (delete)   3     blank and duplicate turns have to go
===========  ====  ==========================================================

The alignment is Wagner and Fischer's, against the alternating string of each feasible
length.  Those strings end alike, so one table of turns left and roles left holds the costs
of them all.  A quick repair gives an incumbent cost, which bounds how far a better one can
stray from one role for each turn (Ukkonen's band).  The cheapest edits of all lengths are
traced back, and the audit that sorts first wins.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RIGHT_ORDERS = ("su", "ua", "au")
SENTENCE_ENDS = (".", "!", "?")
SPACES = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: A turn in an alignment is its role's initial (x: another role), as a capital if it is truncated, or - if it has to go.
HAS_TO_GO = "-"
#: More than any cost.
NEVER = 1 << 29


def quick_cost(turns: str) -> int:
    """Cost of a repair found in one walk: insert the role that is due, or rerole what fits nowhere."""
    cost, last = 0, ""
    for turn in turns:
        if turn == HAS_TO_GO:
            cost += DELETE
            continue
        role, due = turn.lower(), "a" if last == "u" else "u"
        cost += TRUNCATED * turn.isupper()
        if role in ("u", "a"):
            cost += INSERT * (role != due)
            last = role
        elif role == "s" and not last:
            last = role
        else:
            cost += REROLE
            last = due
    return cost + INSERT * {"u": 1, "s": 2}.get(last, 0)


class Alignment:
    """Costs of turning the turns from any place on into the last roles of a sound conversation.

    Row ``i`` of ``plain`` holds the cost for the turns from ``i`` on by the number of roles left:
    those roles alternate and end with an assistant.  ``led`` is the same with a system turn still to
    come first.  Column ``k`` stands for as many roles as turns that may stay, less ``band``, plus ``k``.
    """

    def __init__(self, turns: str, incumbent: int) -> None:
        self.turns = turns
        stay = np.array([t != HAS_TO_GO for t in turns], np.int64)
        self.left = np.concatenate([np.cumsum(stay[::-1])[::-1], [0]]).tolist()
        least = DELETE * turns.count(HAS_TO_GO) + TRUNCATED * sum(map(str.isupper, turns))
        self.band = (incumbent - least) // 2
        self.columns = np.arange(2 * self.band + 1)
        # Rows are kept at every step-th place only; those between are worked out again when needed.
        self.step = math.isqrt(len(turns)) + 1
        roles = self.columns - self.band
        row = np.where(roles >= 0, INSERT * roles, NEVER), np.full(len(roles), NEVER)
        self.kept = {len(turns): row}
        for i in range(len(turns) - 1, -1, -1):
            row = self.above(i, *row)
            if i % self.step == 0:
                self.kept[i] = row

    def above(self, i: int, plain: np.ndarray, led: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ``i`` from row ``i + 1``."""
        turn, roles = self.turns[i], self.columns + self.left[i] - self.band
        if turn == HAS_TO_GO:
            new, led = plain + DELETE, led + DELETE
        else:
            late = TRUNCATED * turn.isupper()
            fits = roles % 2 == {"u": 0, "a": 1}.get(turn.lower(), 2)
            used = np.where(roles >= 1, plain + late + np.where(fits, 0, REROLE), NEVER)
            new = np.minimum(np.append(plain[1:], NEVER) + DELETE, used)
            led = np.append(led[1:], NEVER) + DELETE
            if turn.lower() == "s":
                led = np.where((roles % 2 == 1) & (roles >= 3), np.minimum(led, plain + late), led)
        new = np.where(roles >= 0, new, NEVER)
        inserted = np.minimum.accumulate(new - INSERT * self.columns) + INSERT * self.columns
        return np.minimum(inserted, NEVER), np.minimum(led, NEVER)

    def rows(self, first: int) -> dict[int, tuple[list[int], list[int]]]:
        """The rows from ``first`` (a kept one) to the next kept one."""
        last = min(first + self.step, len(self.turns))
        rows = {last: self.kept[last]}
        for i in range(last - 1, first - 1, -1):
            rows[i] = self.above(i, *rows[i + 1])
        return {i: (plain.tolist(), led.tolist()) for i, (plain, led) in rows.items()}

    def cheapest(self) -> tuple[int, str]:
        """The least cost, and of all audits with that cost the one that sorts first."""
        plain, led = self.kept[0]
        roles = self.columns + self.left[0] - self.band
        cost = int(min(plain[roles % 2 == 0].min(initial=NEVER), led.min()))
        ends = [(k, False) for k in np.flatnonzero((plain == cost) & (roles % 2 == 0)).tolist()]
        ends += [(k, True) for k in np.flatnonzero(led == cost).tolist()]
        walks = [(k, seeks, []) for k, seeks in ends]
        for first in range(0, len(self.turns) + 1, self.step):
            rows = self.rows(first)
            last = max(rows)
            walks = [self.walked(rows, first, last, *walk) for walk in walks]
        return cost, min("".join(edits) for _, _, edits in walks)

    def walked(self, rows: dict, i: int, last: int, k: int, seeks: bool, edits: list[str]) -> tuple[int, bool, list[str]]:
        """Follow the cheapest edits from turn ``i`` to turn ``last``, at every turn the one that sorts first."""
        while i < last or (i == len(self.turns) and k > self.band):
            cost = rows[i][seeks][k]
            below = rows[i + 1] if i < last else None
            stays = i < last and self.turns[i] != HAS_TO_GO
            if below and k + stays < len(self.columns) and below[seeks][k + stays] + DELETE == cost:
                edits.append("D")
                i, k = i + 1, k + stays
            elif not seeks and k and rows[i][0][k - 1] + INSERT == cost:
                edits.append("I")
                k -= 1
            else:
                due = "s" if seeks else "ua"[(k + self.left[i] - self.band) % 2]
                edits.append("K" if self.turns[i].lower() == due else "R")
                i, seeks = i + 1, False
        return k, seeks, edits


def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair; the audit names the edits in order by their initials."""
    return Alignment(turns, quick_cost(turns)).cheapest()


@functools.lru_cache(maxsize=50_000)
def cached_edits(turns: str) -> tuple[int, str]:
    """:func:`cheapest_edits` for short conversations, most of which are alike."""
    return cheapest_edits(turns)


def edits_in_place(audit: str) -> tuple[list[int | None], list[str | None]]:
    """For each turn of the repaired conversation: the place (from 1) it had, and its role if that is new."""
    places, roles, place = [], [], 0
    result = len(audit) - audit.count("D")
    for edit in audit:
        place += edit != "I"
        if edit != "D":
            left = result - len(places)
            places.append(None if edit == "I" else place)
            roles.append(None if edit == "K" else "assistant" if left % 2 else "user")
    return places, roles


def checked_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conversation, place, turn, role, text, fault, misplaced) of every turn.

    ``place`` counts a conversation's turns from 1, by turn number (nulls first), then role and text.
    ``fault`` is the first that applies: blank (only white space), duplicate (an earlier turn has the
    same role and text), truncated (the text does not end with a full stop, exclamation or question mark) or
    null.  ``misplaced``: this role cannot follow the one before.  A null role or text counts as empty.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))],
    )
    in_order = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conversation", "role", "text").orderBy("place")
    initial, end = F.left("role", F.lit(1)), F.rtrim("text", F.lit(SPACES))
    pair = F.concat(F.lag(initial).over(in_order), initial)
    fault = (
        F.when(end == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(*SENTENCE_ENDS), "truncated")
    )
    placed = rows.select("*", F.row_number().over(in_order).alias("place"), F.coalesce(~pair.isin(*RIGHT_ORDERS), F.lit(False)).alias("misplaced"))
    return placed.select("conversation", "place", "turn", "role", "text", fault.alias("fault"), "misplaced")


def conversation_audits(checked: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`checked_turns`: its faults and its cheapest repair.

    Columns: conversation; gaps, the turn numbers missing between the first and the last; blank, duplicate,
    truncated and misplaced turns; cost and audit; and for the turns of the repaired conversation their
    earlier places (null: inserted) and new roles (null: unchanged).  A turn takes one character in its
    conversation's row, and texts stay where they are.  An alignment's time grows with the turns times
    those out of order.
    """
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), HAS_TO_GO).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    marks = F.array_sort(F.collect_list(F.struct("place", mark.alias("mark"))))
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    found = checked.groupBy("conversation").agg(
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("misplaced").alias("misplaced"),
        F.array_join(F.transform(marks, lambda m: m["mark"]), "").alias("turns"),
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column("turns").to_pylist()
            repairs = [cached_edits(t) if len(t) < 100 else cheapest_edits(t) for t in turns]
            places, roles = zip(*(edits_in_place(audit) for _, audit in repairs), strict=True) if repairs else ((), ())
            columns = [
                pa.array([cost for cost, _ in repairs], pa.int64()),
                pa.array([audit for _, audit in repairs], pa.string()),
                pa.array(places, pa.list_(pa.int32())),
                pa.array(roles, pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "cost", "audit", "places", "roles"])

    kind = checked.schema["conversation"].dataType.simpleString()
    return found.mapInArrow(
        align,
        f"conversation {kind}, gaps long, blank long, duplicate long, truncated long, misplaced long, "
        "cost long, audit string, places array<int>, roles array<string>",
    )


def repaired_turns(checked: DataFrame, audits: DataFrame) -> DataFrame:
    """(conversation, position, role, text): the turns of the repaired conversations, from position 0."""
    edits = audits.select("conversation", F.posexplode(F.arrays_zip("places", "roles")).alias("position", "edit"))
    edits = edits.select("conversation", "position", F.col("edit.places").alias("place"), F.col("edit.roles").alias("new_role"))
    return edits.join(checked.select("conversation", "place", "role", "text"), ["conversation", "place"], "left").select(
        "conversation", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )

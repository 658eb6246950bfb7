"""Conversation repair against every possible list of edits. All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from wafertrace.llm.conversations import checked_turns, cheapest_edits, conversation_audits, quick_cost, repaired_turns

SOUND = re.compile("(s?(ua)+)?")


def every_repair(turns: str, most: int):
    """(cost, audit) of every way to edit the turns into a sound conversation for ``most`` at the most."""

    def edited(rest: str, roles: str, cost: int, audit: str):
        if cost > most:
            return
        if not rest and SOUND.fullmatch(roles):
            yield cost, audit
        for role in "ua":
            yield from edited(rest, roles + role, cost + 2, audit + "I")
        if rest:
            turn, left = rest[0], rest[1:]
            yield from edited(left, roles, cost + 3, audit + "D")
            if turn != "-":
                yield from edited(left, roles + turn.lower(), cost + turn.isupper(), audit + "K")
                for role in "ua":
                    yield from edited(left, roles + role, cost + 2 + turn.isupper(), audit + "R")

    return edited(turns, "", 0, "")


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_cheapest_edits_of_all_short_conversations(length):
    for turns in map("".join, itertools.product("suaUx-" if length > 2 else "suaxSUAX-", repeat=length)):
        cost, audit = cheapest_edits(turns)
        assert (cost, audit) == min(every_repair(turns, min(cost, 3 * length))), turns
        assert quick_cost(turns) >= cost


def test_cheapest_edits_of_longer_conversations():
    rng = random.Random(8)
    for _ in range(60):
        turns = "".join(rng.choices("suaUA-x", (1, 9, 9, 1, 1, 1, 1), k=rng.randint(4, 8)))
        cost, audit = cheapest_edits(turns)
        if cost <= 7:
            assert (cost, audit) == min(every_repair(turns, cost)), turns


def test_a_very_long_conversation():
    turns = "s" + "ua" * 3000 + "u" + "ua" * 2000 + "-" + "uA" * 500
    cost, audit = cheapest_edits(turns)
    assert cost == 2 + 3 + 500 and len(audit) == len(turns) + 1 and audit.count("I") == 1


def test_faults_and_repaired_turns(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 5, "assistant", "Hi"),
        (2, None, "user", "First!"), (2, 3, "assistant", " \n\t"), (2, 3, "tool", None),
        (3, 1, None, "Nobody said this."), (3, None, None, None),
        (4, 7, "assistant", "An answer. \n"),
    ]
    frame = spark.createDataFrame([(*t, "own column") for t in turns], "conv_id long, turn int, role string, text string, place string")
    checked = checked_turns(frame.repartition(3)).cache()
    audits = conversation_audits(checked).cache()
    found = {r.conversation: (r.gaps, r.blank, r.duplicate, r.truncated, r.misplaced, r.cost, r.audit) for r in audits.collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 4, "KKDK"),
        2: (0, 2, 0, 0, 1, 8, "KDDI"),
        3: (0, 1, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 0, 0, 2, "IK"),
    }
    lines: dict[int, list] = {}
    for r in repaired_turns(checked, audits).orderBy("conversation", "position").collect():
        lines.setdefault(r.conversation, []).append((r.role, r.text))
    assert lines == {
        1: [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi")],
        2: [("user", "First!"), ("assistant", "")],
        4: [("user", ""), ("assistant", "An answer. \n")],
    }
    nothing = checked_turns(frame.limit(0))
    assert conversation_audits(nothing).count() == 0 and repaired_turns(nothing, conversation_audits(nothing)).count() == 0

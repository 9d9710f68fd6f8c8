"""Conversation repair against all possible edits. All turns are made up for the tests."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import product

import pytest

from tillroll.llm import conversations as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
TURNS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi.")],
    2: [(0, "user", "Hello?"), (2, "user", "Hello?"), (3, "assistant", "No end"), (3, "assistant", "No end")],
    3: [(None, "assistant", "First."), (4, "user", " \n"), (9, "user", "Last! ")],
    4: [(None, None, None)],
    5: [(7, "User", "Upper."), (8, "assistant", "One."), (9, "assistant", "Two."), (9, "tool", "A b c.")],
    6: [(i, ("user", "assistant")[i % 2], f"Turn {i // 3}{'.' * (i % 7 > 0)}") for i in range(60)],
}


def cheapest(turns: str) -> tuple[int, str]:
    """The least of all edits of a few turns, with up to two insertions between any of them."""
    choices = []
    for turn in turns:
        extra = 3 * turn.isupper()
        kept = [("K", turn.lower(), extra), ("R", "u", 3 + extra), ("R", "a", 3 + extra)] if turn != "-" else []
        choices.append([("D", "", 4), *kept])
    found = []
    for edits in product(*choices):
        for new in product(("", "u", "a", "ua", "au"), repeat=len(turns) + 1):
            if re.fullmatch("(s?(ua)+)?", new[0] + "".join(e[1] + n for e, n in zip(edits, new[1:]))):
                audit = "I" * len(new[0]) + "".join(e[0] + "I" * len(n) for e, n in zip(edits, new[1:]))
                found.append((sum(e[2] for e in edits) + 3 * sum(map(len, new)), audit))
    return min(found)


@pytest.mark.parametrize("length", range(4))
def test_lightest_repairs(length):
    for i, turns in enumerate(map("".join, product("suaUAX-", repeat=length))):
        whole, parts = repair.lightest(turns), repair.joined_all([repair.lightest(t) for t in turns])
        assert whole == parts
        if length < 3 or i % 9 == 0:
            assert min(whole[repair.NOBODY, goal] for goal in repair.GOALS) == cheapest(turns)


@pytest.mark.parametrize("partitions", [1, 7])
def test_faults_and_repaired_turns(spark, partitions):
    rows = [(c, *turn, "x") for c, turns in TURNS.items() for turn in turns]
    # The further column has the name of one that the operator returns.
    table = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    found = repair.repairs(table)
    got = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert got[2] == (1, 0, 2, 1, 2, 11, "KDKD")
    assert got[3] == (4, 1, 0, 0, 1, 10, "IKDKI")
    assert got[4] == (0, 1, 0, 0, 0, 4, "D")
    assert got[5][:5] == (0, 0, 0, 0, 3)
    turns = {}
    for r in sorted(repair.repaired(table, found).collect()):
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert turns[1] == ["system:Be kind.", "user:Hello?", "assistant:Hi."]
    assert turns[2] == ["user:Hello?", "assistant:No end"]
    assert 4 not in turns
    for lines in turns.values():
        assert re.fullmatch("s?(ua)+", "".join(line[0] for line in lines))
    digests = {r.conv_id: r.repaired_sha256 for r in repair.repaired_digests(table, found).collect()}
    assert digests == {c: sha256("\n".join(turns.get(c, [])).encode()).hexdigest() for c in TURNS}


def test_empty_table(spark):
    assert repair.repairs(spark.createDataFrame([], SCHEMA)).count() == 0

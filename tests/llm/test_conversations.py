"""Conversation repair against an exhaustive search, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from stockflow.llm import conversations as C

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_edits(turns: str) -> tuple[int, str]:
    """Cheapest edits by trying all, the least audit of equal ones; two inserts in a row never help more than once."""
    ways = {"": (0, "")}
    for turn in [*turns, None]:
        for _ in range(2):
            for last, (cost, audit) in list(ways.items()):
                way = cost + 5, audit + "I"
                ways[NEXT[last]] = min(ways.get(NEXT[last], way), way)
        if turn is None:
            break
        onward: dict[str, tuple[int, str]] = {}
        for last, (cost, audit) in ways.items():
            options = [(last, 2, "D")]
            if turn != "-":
                cut = 5 if turn.isupper() else 0
                options.append((NEXT[last], 1 + cut, "R"))
                if turn.lower() == NEXT[last] or (turn.lower() == "s" and last == ""):
                    options.append((turn.lower(), cut, "K"))
            for state, price, edit in options:
                way = cost + price, audit + edit
                onward[state] = min(onward.get(state, way), way)
        ways = onward
    return min(ways[s] for s in ("", "a") if s in ways)


def test_search_from_both_ends_finds_the_least_of_the_cheapest():
    rng = random.Random(4)
    for _ in range(1500):
        turns = "".join(rng.choices("suaSUAx-", [2, 6, 6, 1, 2, 2, 1, 2], k=rng.randint(0, 9)))
        assert C.cheapest_edits(turns) == plain_edits(turns), turns


def test_pieces_give_the_edits_of_the_whole():
    rng = random.Random(5)
    for _ in range(150):
        turns = "".join(rng.choices("suaUAx-", k=rng.randint(2, 14)))
        cut = rng.randint(1, len(turns) - 1)
        parts = [(turns[:cut], [C.BEGIN], [(e,) for e in range(4)]), (turns[cut:], range(4), [(C.BEGIN, C.ASSISTANT)])]
        routes = [[(s, e[0], C.cheapest_edits(t, s, e)) for s in starts for e in ends] for t, starts, ends in parts]
        pieces = [[{"start": s, "end": e, "cost": r[0], "audit": r[1]} for s, e, r in own if r] for own in routes]
        assert C.joined_edits(pieces) == plain_edits(turns), turns


SCHEMA = "conv_id long, turn long, role string, text string, cost string, number int"


def repaired(spark, rows):
    turns = C.numbered_turns(spark.createDataFrame([(*r, "x", 9) for r in rows], SCHEMA))
    repairs = C.repair_conversations(turns)
    left = C.repaired_turns(turns, repairs)
    return repairs, left, C.conversation_digests(left)


def test_faults_edits_and_texts(spark):
    rows = [
        *[(1, 0, "system", "Be brief."), (1, 2, "user", "Why?"), (1, 2, "user", "Why?"), (1, 5, "assistant", "So"), (1, 6, "user", " \t")],
        *[(None, None, "user", "Hello."), (None, 3, None, None), (None, 1, "assistant", "Yes. ")],
        *[(3, 1, "user", None), (4, None, "tool", "x.")],
    ]
    repairs, left, digests = repaired(spark, rows)
    found = {r["conv_id"]: tuple(r)[1:8] for r in repairs.collect()}
    assert found[1] == (3, 1, 1, 1, 1, 8, "RRDDD")
    assert found[None] == (1, 1, 0, 0, 1, 2, "KKD")
    assert found[3] == (0, 1, 0, 0, 0, 2, "D")
    assert found[4] == (0, 0, 0, 0, 0, 2, "D")
    texts = {}
    for r in sorted(left.collect(), key=lambda r: r["place"]):
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert texts == {1: ["user:Be brief.", "assistant:Why?"], None: ["user:Hello.", "assistant:Yes. "]}
    expected = {i: hashlib.sha256("\n".join(t).encode()).hexdigest() for i, t in texts.items()}
    assert {r["conv_id"]: r["sha256"] for r in digests.collect()} == expected


def test_long_conversation_and_empty_table(spark):
    rng = random.Random(6)
    roles = [rng.choice(["user", "assistant"]) for _ in range(1300)]
    repairs, _, _ = repaired(spark, [(1, i, r, f"{i}.") for i, r in enumerate(roles)])
    row = repairs.first()
    assert (row["cost"], row["audit"]) == plain_edits("".join(r[0] for r in roles))
    assert [d.count() for d in repaired(spark, [])] == [0, 0, 0]


@pytest.mark.parametrize("text", ["", " \n", "\x0b"])
def test_blank_texts(spark, text):
    repairs, left, _ = repaired(spark, [(1, 0, "user", text)])
    assert repairs.first()["audit"] == "D" and left.count() == 0

"""Conversation repair against a search through all edits. The turns are made up for the test."""

import itertools
import random
import re

from churnwise.llm import conversations


def _every_repair(turns, marks):
    """All ways to edit the turns with at most two insertions in a row: (cost, edits, result)."""
    made = [(2, "I", ((role, ""),)) for role in ("user", "assistant")]
    made += [(a[0] + b[0], "II", a[2] + b[2]) for a, b in itertools.product(made, made)] + [(0, "", ())]
    ways = [made]
    for (role, text), mark in zip(turns, marks):
        own = [(3, "D", ())]
        if mark in (None, "truncated"):
            extra = int(mark == "truncated")
            own += [(extra, "K", ((role, text),)), (2 + extra, "R", (("user", text),)), (2 + extra, "R", (("assistant", text),))]
        ways += [own, made]
    found = [(0, "", ())]
    for options in ways:
        found = [(a + c, b + d, x + y) for a, b, x in found for c, d, y in options if a + c <= 3 * len(turns)]  # deleting all is enough
    return [w for w in found if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in w[2]))]


def test_repairs_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(3)
    cases = [[], [("system", "Be kind.")], [("user", "Hi!"), ("user", "Hi!")], [("assistant", "Yes."), (" ", "No.")]]
    cases += [[(rng.choice(["system", "user", "assistant", "tool"]), rng.choice(["a.", "b", "c!", "d? \n", " ", ""])) for _ in range(rng.randint(1, 3))]
              for _ in range(150)]
    for turns in cases:
        marks = conversations.faults(turns)
        cost, edits, result = min(_every_repair(turns, marks), key=lambda way: way[:2])
        assert conversations.cheapest_edits([role for role, _ in turns], marks) == (cost, edits), turns
        assert conversations.edited(turns, edits) == list(result)


def test_reports_faults_and_takes_turns_in_order(spark):
    made = [(1, 3, "user", "Why?", "x"), (1, 1, "user", "Hello.", "x"), (1, 7, "assistant", "Because", "x"), (1, 3, "user", "Why?", "x"),
            (2, None, None, None, "x"), (3, None, "assistant", "Good.", "x"), (3, -1, "user", "A question.", "x"), (None, 1, "user", "Hi.", "x")]
    table = spark.createDataFrame(made, "conv_id long, turn int, role string, text string, cost string")
    got = {r.conv_id: r for r in conversations.repair(table).collect()}
    assert got[1][1:8] == (4, 0, 1, 1, 2, 6, "KIKDK")
    assert [tuple(t) for t in got[1].turns] == [("user", "Hello."), ("assistant", ""), ("user", "Why?"), ("assistant", "Because")]
    assert got[2][1:] == (0, 1, 0, 0, 0, 3, "D", [])
    assert got[3].audit == "IKKI" and got[3].gaps == 0 and len(got) == 4
    assert conversations.repair(table.limit(0)).count() == 0


def test_long_conversations():
    turns = [("user" if k % 2 else "assistant", f"{k}.") for k in range(1, 3001)]
    assert conversations.cheapest_edits([role for role, _ in turns], conversations.faults(turns)) == (0, "K" * 3000)

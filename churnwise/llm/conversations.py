"""Repair conversations so that user and assistant take turns, at the least cost.

A repaired conversation is empty, or an optional system turn followed by one or more pairs of a user and
an assistant turn. Turns may be kept, given another role or deleted, and empty ones inserted. The
cheapest way is a shortest path through a graph whose nodes are a place between two turns and what may
come next there.

A path's length is one large integer: its high digits are the cost, its low digits the edits' letters
from the first on, with zeros after the last. So the smallest integer is the cheapest way, and among equally cheap
ones the first in the alphabet.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
_LETTERS = "\0DIKR"  # in the order of the alphabet; a digit takes three bits
_DIGIT = 3
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: What may come next: anything, a user turn after the system's, an assistant turn, or a user turn or the end.
_START, _FIRST, _ANSWER, _NEXT = range(4)
_AFTER = {(_START, "s"): _FIRST, (_START, "u"): _ANSWER, (_FIRST, "u"): _ANSWER, (_ANSWER, "a"): _NEXT, (_NEXT, "u"): _ANSWER}
_ENDS = (_START, _NEXT)
_EXPECTED = {_START: "user", _FIRST: "user", _ANSWER: "assistant", _NEXT: "user"}
_SPACES = " \t\n\v\f\r"


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn (role, text): blank, duplicate of an earlier one, truncated, or None."""
    found, seen = [], set()
    for turn in turns:
        last = turn[1].rstrip(_SPACES)[-1:]
        found.append("blank" if not last else "duplicate" if turn in seen else None if last in ".!?" else "truncated")
        seen.add(turn)
    return found


def cheapest_edits(roles: list[str], found: list[str | None]) -> tuple[int, str]:
    """The cost of the cheapest repair and its edits' letters, for each turn's role and fault."""
    width = _DIGIT * (3 * len(roles) + 3)  # no cheapest way has more than two insertions in a row
    low = (1 << width) - 1

    def before(cost: int, letter: str, rest: int) -> int:
        edits = rest & low
        return rest - edits + (cost << width) + (_LETTERS.index(letter) << (width - _DIGIT)) + (edits >> _DIGIT)

    never = 1 << (width + 64)
    ways = [0 if state in _ENDS else never for state in range(4)]

    def with_insertions(ways: list[int]) -> list[int]:
        for _ in range(3):
            ways = [min(way, before(INSERT_COST, INSERT, ways[_AFTER[state, _EXPECTED[state][0]]])) for state, way in enumerate(ways)]
        return ways

    ways = with_insertions(ways)
    for role, fault in zip(reversed(roles), reversed(found), strict=True):
        now = []
        for state in range(4):
            options = [before(DELETE_COST, DELETE, ways[state])]
            if fault not in ("blank", "duplicate"):
                more = TRUNCATED_COST if fault else 0
                options.append(before(REROLE_COST + more, REROLE, ways[_AFTER[state, _EXPECTED[state][0]]]))
                if (state, role[:1]) in _AFTER:
                    options.append(before(more, KEEP, ways[_AFTER[state, role[:1]]]))
            now.append(min(options))
        ways = with_insertions(now)
    cost, edits = ways[_START] >> width, ways[_START] & low
    digits = [edits >> at & 7 for at in range(width - _DIGIT, -1, -_DIGIT)]
    return cost, "".join(_LETTERS[d] for d in digits if d)


def edited(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after these edits."""
    state, rest, out = _START, iter(turns), []
    for edit in edits:
        role, text = (None, "") if edit == INSERT else next(rest)
        if edit != DELETE:
            role = role if edit == KEEP else _EXPECTED[state]
            out.append((role, text))
            state = _AFTER[state, role[:1]]
    return out


def _repair(batches):
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        rows = []
        for found in batch.column("turns"):
            found = found.as_py()
            turns = [(t["role"], t["text"]) for t in found]
            marks = faults(turns)
            cost, edits = cheapest_edits([role for role, _ in turns], marks)
            initials = [role[:1] for role, _ in turns]
            illegal = sum(x + y not in ("su", "ua", "au") for x, y in zip(initials[:-1], initials[1:]))
            numbers = {t["turn"] for t in found} - {None}
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            rows.append((gaps, marks.count("blank"), marks.count("duplicate"), marks.count("truncated"), illegal, cost, edits,
                         [{"role": role, "text": text} for role, text in edited(turns, edits)]))
        columns = list(zip(*rows)) or [[]] * 8
        yield pa.record_batch([batch.column("conversation"), *(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.string()),
                               pa.array(columns[7], turn_type)],
                              names=["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"])


def repair(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
           text_column: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    Turns are taken by number, those without one first; equal numbers by role, then text. A null role
    or text counts as a space. Keeping a turn is free, but costs 1 if it is truncated, meaning that it doesn't end with
    `.`, `!` or `?`; another role costs 2 more, an inserted empty turn 2, and deleting one 3. Turns without text
    and repetitions of an earlier role and text must go. Only a role's first letter is looked at.

    Returns id_column, gaps (missing numbers between the smallest and largest), the counts blank,
    duplicate, truncated (each turn's first fault) and illegal (neighbours whose roles can't follow each other),
    cost, audit (the edits' letters: Keep, Rerole, Delete, Insert) and turns, an array of role and text.

    A conversation is handled as a whole, so the memory of a task limits how long one can be.
    """
    space = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    turn = F.struct(F.col(turn_column).cast("long").alias("turn"), space(role_column).alias("role"), space(text_column).alias("text"))
    grouped = turns.groupBy(F.col(id_column).alias("conversation")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    key = grouped.schema["conversation"].dataType.simpleString()
    return grouped.mapInArrow(_repair, f"conversation {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                       "audit string, turns array<struct<role: string, text: string>>").withColumnRenamed("conversation", id_column)

"""Conversations brought back to turns that alternate between user and assistant.

A repaired conversation is empty, or one optional system turn and then pairs of
a user's and an assistant's turn. The turns are aligned to the end of the
alternating string ``uaua...`` with the edit distance of Wagner and Fischer:
one table gives the cost for every feasible length. A first repair that only
inserts turns and changes roles bounds how many turns can be inserted or
deleted at all, and with it the band of lengths looked at (Ukkonen). Among the lengths
of least cost the edits are traced back, and the least list of edits wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
BLANKS = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
INFINITE = float("inf")


@dataclass(frozen=True)
class Turn:
    """A turn and its first fault: blank, duplicate, truncated or none."""

    role: str
    text: str
    fault: str | None

    @property
    def dropped(self) -> bool:
        return self.fault in ("blank", "duplicate")

    @property
    def kept_cost(self) -> int:
        return TRUNCATED if self.fault == "truncated" else 0


def with_faults(turns: list[tuple[str, str]]) -> list[Turn]:
    """The turns (role, text) in order with their faults."""
    seen, found = set(), []
    for role, text in turns:
        end = text.rstrip(BLANKS)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        found.append(Turn(role, text, fault))
    return found


def band(turns: list[Turn]) -> int:
    """How many more turns may be inserted than deleted, or the other way, in a repair of least cost.

    Each insertion costs 2 more than keeping all turns would, each deletion too.
    """
    cost, expected, first = 0, "u", True
    for turn in turns:
        own = turn.role[:1]
        if turn.dropped or (own == "s" and first):
            first = first and turn.dropped
            continue
        first = False
        if own in ROLES and own != expected:
            cost += INSERT  # the expected one before it, so that the next is expected again
            continue
        cost += 0 if own in ROLES else REROLE
        expected = "a" if expected == "u" else "u"
    return (cost + 2 * INSERT) // 2 + 1


def costs(turns: list[Turn]) -> list[dict[int, float]]:
    """For each turn, the cost of making it and those after it the last k turns of the alternating string, by k."""
    width, left = band(turns), 0
    table = [{k: INSERT * k for k in range(width + 1)}]
    for turn in reversed(turns):
        after, own = table[-1], {}
        left += not turn.dropped
        for k in range(max(0, left - width), left + width + 1):
            cost = DELETE + after.get(k, INFINITE)
            if not turn.dropped:
                changed = 0 if turn.role[:1] == "ua"[k % 2] else REROLE
                cost = min(cost, INSERT + own.get(k - 1, INFINITE), changed + turn.kept_cost + after.get(k - 1, INFINITE))
            own[k] = cost
        table.append(own)
    return table[::-1]


def trace(turns: list[Turn], table: list[dict[int, float]], i: int, k: int) -> str:
    """The first list of edits in alphabetical order that makes the turns from the i-th on the last k, at least cost."""
    edits = []
    while i < len(turns) or k:
        cost = table[i][k]
        if i < len(turns) and cost == DELETE + table[i + 1].get(k, INFINITE):
            edits.append("D")
            i += 1
        elif cost == INSERT + table[i].get(k - 1, INFINITE):
            edits.append("I")
            k -= 1
        else:
            edits.append("K" if turns[i].role[:1] == "ua"[k % 2] else "R")
            i, k = i + 1, k - 1
    return "".join(edits)


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """(cost, edits) of the best repair: K keeps a turn, R changes its role, D deletes it, I inserts one."""
    table = costs(turns)
    ends = [(cost, -1, k) for k, cost in table[0].items() if k % 2 == 0]
    for i, turn in enumerate(turns):  # a system turn kept as the first, all before it deleted
        if turn.role[:1] == "s" and not turn.dropped:
            before = DELETE * i + turn.kept_cost
            ends += [(before + cost, i, k) for k, cost in table[i + 1].items() if k % 2 == 0 and k]
    least = min(cost for cost, _, _ in ends)
    return least, min("D" * i + "K" * (i >= 0) + trace(turns, table, i + 1, k) for cost, i, k in ends if cost == least)


def repaired(turns: list[Turn], edits: str) -> list[dict[str, str]]:
    """The turns after the edits; what is inserted has an empty text."""
    found, rest = [], iter(turns)
    for edit in edits:
        turn = next(rest) if edit != "I" else Turn("", "", None)
        if edit == "D":
            continue
        last = found[-1]["role"][:1] if found else ""
        role = turn.role if edit == "K" else ROLES["a" if last == "u" else "u"]
        found.append({"role": role, "text": turn.text})
    return found


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``, repaired, with what was wrong.

    gaps: turn numbers missing between the least and the greatest; blank,
    duplicate, truncated: turns whose first fault is having no visible
    character, repeating an earlier one's role and text, or not ending in
    ``.``, ``!`` or ``?``; illegal: neighbours whose roles don't follow each
    other. cost and audit are those of the cheapest edits, the first in
    alphabetical order where several cost the same; turns is the result.

    Turns stand in the order of turn, nulls first, then role and text. A null
    role or text is an empty one, rows without conv_id form one conversation,
    other columns don't matter. A conversation must fit in a task's memory, as
    its repaired turns do.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [repair_one(turns) for turns in batch.column(1).to_pylist()]
            columns = [batch.column(0), *(pa.array([r[name] for r in rows], kind) for name, kind in RESULT.items())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", *RESULT])

    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    ordered = F.sort_array(F.collect_list(F.struct(F.col("turn").cast("long").alias("turn"), text("role"), text("text"))))
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(ordered.alias("turns"))
    counts = ", ".join(f"{name} long" for name in COUNTS)
    return grouped.mapInArrow(repair, f"conv_id long, {counts}, audit string, turns array<struct<role:string,text:string>>")


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
RESULT = dict.fromkeys(COUNTS, pa.int64()) | {
    "audit": pa.string(),
    "turns": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])),
}


def repair_one(rows: list[dict]) -> dict:
    """A conversation's rows (turn, role, text) in order to its row of the result, by column."""
    turns = with_faults([(row["role"], row["text"]) for row in rows])
    numbers = {row["turn"] for row in rows} - {None}
    faults = Counter(turn.fault for turn in turns)
    initials = [turn.role[:1] for turn in turns]
    cost, edits = cheapest_edits(turns)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults[fault] for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": edits,
        "turns": repaired(turns, edits),
    }

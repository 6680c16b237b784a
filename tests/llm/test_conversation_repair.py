"""Repaired conversations against a search through all lists of edits. All turns are made up."""

from __future__ import annotations

import random
import re
from functools import cache

from meterlens.llm.conversation_repair import cheapest_edits, repair_conversations, repaired, with_faults


def brute(turns) -> tuple[int, str]:
    """The least (cost, edits) of all that give a legal conversation, tried one by one."""

    @cache
    def rest(i: int, state: str) -> list[tuple[int, str]]:
        """Best edits of the turns from the i-th on after roles that end in ``state``, without insertions first."""
        options = [(0, "")] if i == len(turns) and state in ("", "a") else []
        if i < len(turns):
            turn = turns[i]
            options += [(3 + c, "D" + e) for c, e in inserted(i + 1, state)]
            if turn.fault not in ("blank", "duplicate"):
                extra = turn.fault == "truncated"
                options += [(extra + c, "K" + e) for c, e in step(i + 1, state, turn.role[:1])]
                options += [(2 + extra + c, "R" + e) for role in "ua" for c, e in step(i + 1, state, role)]
        return [min(options)] if options else []

    def step(i: int, state: str, role: str) -> list[tuple[int, str]]:
        legal = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
        return inserted(i, role) if role and role in legal else []

    def inserted(i: int, state: str) -> list[tuple[int, str]]:
        """``rest`` after no, one, two or three insertions."""
        options, cost, edits = rest(i, state), 0, ""
        for _ in range(3):
            state = "a" if state == "u" else "u"
            cost, edits = cost + 2, edits + "I"
            options = options + [(cost + c, edits + e) for c, e in rest(i, state)]
        return options

    return min(inserted(0, ""))


def test_edits_match_search_through_all(spark):
    draw = random.Random(3)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "No!", "cut off", " ", "Why?", "more, ", "Well. "]
    for _ in range(4000):
        rows = [(draw.choices(roles, [2, 5, 5, 1, 1])[0], draw.choice(texts)) for _ in range(draw.randint(0, 9))]
        turns = with_faults(rows)
        cost, edits = cheapest_edits(turns)
        assert (cost, edits) == brute(turns), rows
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][:1] for t in repaired(turns, edits))), rows


def test_long_conversation():
    draw = random.Random(5)
    rows = [("assistant" if k % 2 else "user", f"Turn {k}.") for k in range(1000) if draw.random() > 0.1]
    cost, edits = cheapest_edits(with_faults(rows))
    breaks = sum(a[0] == b[0] for a, b in zip(rows, rows[1:]))
    assert 0 < cost <= 2 * breaks + 4
    assert len(repaired(with_faults(rows), edits)) % 2 == 0


def test_faults_and_edits_by_hand(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."),
        (1, 5, "user", "And then"), (1, 6, "assistant", "\t"), (2, None, "user", "One."), (2, 1, "user", "Two."),
        (3, 0, None, None), (None, 0, "assistant", "Alone."), (4, 0, "user", "x" * 200_000 + "."), (4, 1, "assistant", "Long."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS cost", "'x' AS audit")
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    summary = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in found.items()}
    assert summary == {
        1: (2, 1, 1, 1, 1, 9, "KKKDDD"),  # costs as much as keeping the cut off turn and inserting an answer
        2: (0, 0, 0, 0, 1, 2, "KR"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
        4: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert [t.role + ":" + t.text for t in found[1].turns] == ["system:Be kind.", "user:Hi!", "assistant:Hello."]
    assert [t.role + ":" + t.text for t in found[None].turns] == ["user:", "assistant:Alone."]
    assert found[3].turns == []
    assert repair_conversations(turns.limit(0)).count() == 0

"""Repairs are the cheapest and first by letters, as a plain recursion over all repairs finds them."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from courtline.llm.conversation_repair import Repair, Turn, repair_conversations, repair_report

#: Made-up turns for the test, whole, blank, repeated and broken off.
TEXTS = ["Yes.", "No!", "so it", "", " \n", "why? ", "and then", " "]
ROLES = ["system", "user", "assistant", "user", "assistant", "tool", ""]


def conversation(rng, most):
    return [(rng.choice(ROLES), rng.choice(TEXTS) if rng.random() < 0.5 else f"{rng.random()}{rng.choice('.!? x')}") for _ in range(rng.randint(0, most))]


def faults(said):
    found = []
    for i, (role, text) in enumerate(said):
        text_end = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not text_end else "duplicate" if (role, text) in said[:i] else "truncated" if text_end[-1] not in ".!?" else None)
    return found


def cheapest(said):
    """(cost, letters, lines) over every repair with at most two inserted turns in a row."""
    fault = faults(said)

    @cache
    def best(i, before, inserted):
        options = [(0, "", ())] if i == len(said) and before in ("", "a") else []
        fits = lambda role: role != "" and before + role[0] in ("s", "u", "su", "ua", "au")

        def go(cost, letter, role, text, step):
            if fits(role):
                c, letters, lines = best(i + step, role[0], 0 if step else inserted + 1)
                options.append((cost + c, letter + letters, (f"{role}:{text}", *lines)))

        if inserted < 2:
            go(2, "I", "user", "", 0)
            go(2, "I", "assistant", "", 0)
        if i < len(said):
            (role, text), more = said[i], fault[i] == "truncated"
            c, letters, lines = best(i + 1, before, inserted)
            options.append((3 + c, "D" + letters, lines))
            if fault[i] in (None, "truncated"):
                go(more, "K", role, text, 1)
                go(2 + more, "R", "user", text, 1)
                go(2 + more, "R", "assistant", text, 1)
        return min(options, default=(10**9, "", ()))

    return best(0, "", 0)


@pytest.mark.parametrize("window,most,times", [(64, 7, 3000), (2, 30, 600), (5, 60, 300)])
def test_every_repair_is_the_cheapest(window, most, times):
    rng = random.Random(window)
    for _ in range(times):
        said = conversation(rng, most)
        repair = Repair(window)
        edits = [e for i, (role, text) in enumerate(said) for e in repair.add(Turn(i, role, text))]
        edits += repair.end()
        cost, letters, lines = cheapest(said)
        assert (repair.cost, "".join(e.letter for e in edits)) == (cost, letters), said
        assert [f"{e.role}:{e.text}" for e in edits if e.letter != "D"] == list(lines)
        assert [e.turn.fault for e in edits if e.turn] == faults(said)


def test_long_conversations_keep_few_turns_waiting():
    repair, waiting = Repair(), 0
    for i in range(20_000):
        list(repair.add(Turn(i, "user" if i % 3 else "assistant", f"{i}." if i % 7 else "")))
        waiting = max(waiting, len(repair.waiting))
    assert waiting <= 128


def test_report_and_edits_of_odd_rows(spark):
    rng = random.Random(3)
    said = {c: conversation(rng, 9) for c in [None, *range(40)]}
    said[7] = [("user", f"{i}.") for i in range(300)]
    # Numbers run from 2 in steps of 3, the first turn has none.
    rows = [(c, None if i == 0 else 3 * i - 1, role, text, "x") for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    rows.append((99, None, None, None, "y"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string").repartition(5)
    got = {r["conv_id"]: r.asDict() for r in repair_report(turns).collect()}
    edits = {}
    for r in sorted(repair_conversations(turns).collect(), key=lambda r: r["place"]):
        edits.setdefault(r["conv_id"], []).append(r)
    said = {c: t for c, t in said.items() if t} | {99: [("", "")]}
    assert set(got) == set(said) == set(edits)
    for c, t in said.items():
        cost, letters, lines = cheapest(t)
        found, n = faults(t), len(t) - 1
        initials = [role[:1] for role, _ in t]
        assert got[c] == {
            "conv_id": c, "gaps": max(0, 2 * (n - 1)), "cost": cost, "audit": letters,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
            "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
            **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")}}
        assert "".join(e["edit"] for e in edits[c]) == letters
        assert [f"{e['role']}:{e['text']}" for e in edits[c] if e["edit"] != "D"] == list(lines)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert repair_report(empty).collect() == repair_conversations(empty).collect() == []

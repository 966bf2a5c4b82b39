"""Conversation repair against all possible edits of small, made-up conversations."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from rentwise.llm import conversation_repair
from rentwise.llm.conversation_repair import repair_conversations, repair_plans, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit int, position string"
TEXTS = ["Yes.", "No!", "and so", " ", ""]


def faults(rows):
    seen, found = set(), []
    for _, _, role, text, *_ in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def every_repair(rows):
    """Cost, letters and turns of each way to keep, relabel or drop the turns and add up to two anywhere."""
    found = faults(rows)
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(fault in ("blank", "duplicate") and edit != "D" for fault, edit in zip(found, edits)):
            continue
        for added in itertools.product(range(3), repeat=len(rows) + 1):
            audit = "".join("I" * n + edit for n, edit in zip(added, [*edits, ""]))
            own = iter(rows)
            said = [(letter, (None, None, "", "") if letter == "I" else next(own)) for letter in audit]
            said = [(letter, row) for letter, row in said if letter != "D"]
            for pattern in {"ua" * (len(said) // 2), "s" + "ua" * ((len(said) - 1) // 2)} - {"s"}:
                if len(pattern) == len(said) and all(
                        row[2][:1] == p if letter == "K" else p != "s" for (letter, row), p in zip(said, pattern)):
                    cost = sum({"D": 3, "K": 0, "R": 2, "I": 2}[x] for x in audit)
                    cost += sum(fault == "truncated" and edit != "D" for fault, edit in zip(found, edits))
                    yield cost, audit, [f"{row[2] if letter == 'K' else {'u': 'user', 'a': 'assistant'}[p]}:{row[3]}"
                                        for (letter, row), p in zip(said, pattern)]


@pytest.fixture(scope="module")
def made_up():
    """Short conversations in which any turn may be blank, repeated, cut off or of the wrong role."""
    rng = random.Random(11)
    rows = {}
    for conversation in range(60):
        turns = sorted(rng.sample(range(-2, 6), rng.randint(1, 4)))
        rows[conversation] = [(conversation, turn, rng.choice(["system", "user", "assistant", "tool", ""]), rng.choice(TEXTS), 7, "x")
                              for turn in turns]
        if rng.random() < 0.3 and len(turns) < 4:
            rows[conversation].append(rows[conversation][-1])
    return rows


def test_repairs_are_the_cheapest_of_all(spark, made_up):
    table = spark.createDataFrame([row for rows in made_up.values() for row in rows], SCHEMA).repartition(5)
    got = {r["conv_id"]: r for r in repair_conversations(table).collect()}
    assert set(got) == set(made_up)
    for conversation, rows in made_up.items():
        cost, audit, said = min(every_repair(rows))
        row, found, turns = got[conversation], faults(rows), [r[1] for r in rows]
        assert (row["cost"], row["audit"]) == (cost, audit), rows
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(said).encode()).hexdigest()
        assert [row[fault] for fault in ("blank", "duplicate", "truncated")] == [
            found.count(fault) for fault in ("blank", "duplicate", "truncated")]
        assert row["gaps"] == max(turns) - min(turns) + 1 - len(set(turns))
        assert row["illegal"] == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_nulls_empty_conversations_and_an_empty_table(spark):
    # Made-up turns: one without a number, one without role and text.
    rows = spark.createDataFrame([(1, None, "user", "A?", 0, ""), (1, 3, "assistant", "B.", 0, ""), (2, 1, None, None, 0, "")], SCHEMA)
    everyone = spark.createDataFrame([(1,), (2,), (3,), (3,)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:-1] for r in repair_conversations(rows, everyone).collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 0, "")}
    assert repair_conversations(rows.limit(0)).count() == 0


def test_long_conversations_are_repaired_in_spans(spark, made_up, monkeypatch):
    rng = random.Random(5)
    roles = ["user", "assistant"]
    # A made-up conversation of many turns, some of them missing, blank or cut off.
    rows = [(1, i, roles[i % 2], rng.choice(["", f"turn {i}", *[f"Turn {i}."] * 8]), 0, "") for i in range(700) if rng.random() < 0.9]
    turns = [conversation_repair.Turn(row[2][0], fault == "blank", fault == "truncated") for row, fault in zip(rows, faults(rows))]
    (whole,) = conversation_repair.lightest(turns, {conversation_repair.START: (0, "")}, final=True).values()
    monkeypatch.setattr(conversation_repair, "SPAN", 7)
    search = conversation_repair.Search()
    for turn in turns:
        search.add(turn)
    assert search.finish() == whole
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    plans = repair_plans(table)
    assert plans.first()["audit"] == whole[1]
    said = repaired_turns(table, plans).collect()
    assert [r["position"] for r in said] == list(range(len(said)))
    assert [r["role"] for r in said] == roles * (len(said) // 2)
    assert "".join(r["edit"] for r in said) == whole[1].replace("D", "")

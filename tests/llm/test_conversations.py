"""Conversation repair against all sequences of edits."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import product

import pytest

from eventlens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def judged(rows):
    """Rows in order with their first fault."""
    seen, found = set(), []
    for turn, role, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2])):
        body = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        found.append((turn, role, text, fault))
    return found


def by_hand(rows):
    """The expected result, from the cheapest way through all edits and role orders."""
    found = judged(rows)
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    ways = {"": (0, "", ())}

    def offer(into, role, way):
        if role not in into or way[:2] < into[role][:2]:
            into[role] = way

    def with_inserts(ways):
        for _ in range(3):
            for before, (cost, audit, kept) in list(ways.items()):
                for role in follows[before].replace("s", ""):
                    offer(ways, role, (cost + 5, audit + "I", (*kept, {"u": "user:", "a": "assistant:"}[role])))
        return ways

    for _, role, text, fault in found:
        after = {}
        for before, (cost, audit, kept) in with_inserts(ways).items():
            offer(after, before, (cost + 2, audit + "D", kept))
            if fault in ("", "truncated"):
                extra = 5 * (fault == "truncated")
                if role[:1] and role[0] in follows[before]:
                    offer(after, role[0], (cost + extra, audit + "K", (*kept, f"{role}:{text}")))
                for new in follows[before].replace("s", ""):
                    name = {"u": "user", "a": "assistant"}[new]
                    offer(after, new, (cost + extra + 1, audit + "R", (*kept, f"{name}:{text}")))
        ways = after
    cost, audit, kept = min(way for end, way in with_inserts(ways).items() if end in ("", "a"))
    turns = [turn for turn, *_ in found if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    faults = [fault for *_, fault in found]
    initials = [role[:1] for _, role, *_ in found]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = sha256("\n".join(kept).encode()).hexdigest()
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def test_every_short_sequence_of_turns_gets_the_least_audit():
    letters = {"s": ("system", "."), "u": ("user", "."), "a": ("assistant", "."), "U": ("user", ""), "S": ("system", ""), "-": ("user", None)}
    for n in range(1, 6):
        for turns in product(letters, repeat=n):
            rows = [(i, letters[t][0], "" if letters[t][1] is None else f"text {i}{letters[t][1]}") for i, t in enumerate(turns)]
            ends = conversations.align("".join(turns), "")
            assert min(ends[end] for end in ("", "a") if end in ends) == by_hand(rows)[5:7], turns


@pytest.fixture(scope="module")
def talks():
    """Made-up conversations with all kinds of damage; one is long."""
    rng, rows = random.Random(8), []
    for conv_id in [*range(150), None]:
        for turn in range(700 if conv_id == 9 else rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "assistant", "system", "User", ""]) if rng.random() < 0.3 else ["user", "assistant"][turn % 2]
            text = rng.choice(["", " \n", "Same words.", "It stops in the"]) if rng.random() < 0.3 else f"Turn {turn} is done{rng.choice('.!?')}\n"
            rows += [(conv_id, rng.choice([turn, turn, turn + 1, None]), role, text, "x")] * rng.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("together", [3, 64])
def test_repairs_equal_the_search_by_hand(spark, talks, together):
    table = spark.createDataFrame(talks, SCHEMA).repartition(4)
    by_id = {}
    for conv_id, *row, _ in talks:
        by_id.setdefault(conv_id, []).append(row)
    repairs = conversations.repair_conversations(table, at_once=together)
    assert {row[0]: tuple(row[1:]) for row in repairs.collect()} == {conv_id: by_hand(rows) for conv_id, rows in by_id.items()}

    turns = {}
    for row in conversations.repaired_turns(table, repairs).orderBy("conv_id", "place").collect():
        turns.setdefault(row["conv_id"], []).append(f"{row['role']}:{row['text']}")
    digests = {row["conv_id"]: row["repaired_sha256"] for row in repairs.collect()}
    assert {i: sha256("\n".join(turns.get(i, [])).encode()).hexdigest() for i in digests} == digests


def test_nulls_and_no_rows(spark):
    table = spark.createDataFrame([(1, None, None, None, None), (2, None, None, "Hello.", None), (2, 5, "assistant", "Yes.", None)], SCHEMA)
    found = {row[0]: tuple(row[1:8]) for row in conversations.repair_conversations(table).collect()}
    assert found == {1: (0, 1, 0, 0, 0, 2, "D"), 2: (0, 0, 0, 0, 1, 1, "RK")}
    assert conversations.repair_conversations(table.limit(0)).count() == 0

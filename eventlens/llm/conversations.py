"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. Turns are aligned to such role sequences of
every feasible length with the Wagner-Fischer recurrence. Sequences of all
lengths end alike, so one table over the roles still to come serves them all;
Ukkonen's band keeps it to cells that an edit as cheap as the best one known can
reach. Of equally cheap alignments, the one with the least audit is taken.

Edits, with their letters in the audit and their costs: Keep 0, Rerole to user
or assistant 1, Delete 2, Insert an empty turn 5. Blank and duplicate turns
have to go; one that ends in the middle of a sentence costs 5 more if it stays.

Conversations may be long. A table covers 64 turns at most, and is worked out
for each role that the turns before it may end with; only the best way to each
role goes on. A conversation's rows pass through one task in order, because its
digest is a running hash, but the task holds 64 of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.staging import prepare_workers

TURNS = 64
RESULT_ROWS = 1_000
WHITE = " \t\n\v\f\r"
NEVER = 1 << 40
RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

# What stands before the next turn: nothing, or a turn of this role.
NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
NAMES = {USER: "user", ASSISTANT: "assistant"}
# Turns as one letter each: the role's initial, upper-case if truncated; others as x, those that have to go as -.
GONE = "-"


def _next_role(before: str) -> str:
    return ASSISTANT if before == USER else USER


def _staying(turn: str, role: str) -> int:
    """What it costs to have a turn stand for ``role``."""
    if turn == GONE or role == SYSTEM and turn.lower() != SYSTEM:
        return NEVER
    return (turn.lower() != role) + 5 * turn.isupper()


def _incumbent(turns: str, before: str) -> int:
    """The cost of one plain way to edit the turns, however they have to end."""
    cost = 10  # two turns put in at the end
    for turn in turns:
        if turn == GONE or turn.isupper():
            cost += 2
        elif turn == SYSTEM and before == NOTHING:
            before = SYSTEM
        else:
            before = _next_role(before)
            cost += turn != before
    return cost


class _Table:
    """Least costs from every turn on, by the number of roles still to come, the last being ``end``."""

    def __init__(self, turns: str, end: str, bound: int):
        self.turns, self.end = turns, end
        n, inserts, deletes = len(turns), bound // 5, bound // 2
        self.longest = n + inserts
        self.cost = [[NEVER] * (self.longest + 1) for _ in range(n + 1)]
        self.cost[n][: inserts + 1] = range(0, 5 * inserts + 1, 5)
        for i in range(n - 1, -1, -1):
            here, below, turn = self.cost[i], self.cost[i + 1], turns[i]
            stays = [_staying(turn, self.role(0)), _staying(turn, self.role(1))]
            for left in range(max(0, n - i - deletes), n - i + inserts + 1):
                best = 2 + below[left]
                if left:
                    best = min(best, 5 + here[left - 1], stays[left % 2] + below[left - 1])
                here[left] = best

    def role(self, left: int) -> str:
        """The next role when ``left`` are still to come."""
        return self.end if left % 2 else _next_role(self.end)

    def audit(self, i: int, left: int) -> str:
        """The least audit among the cheapest ways from turn ``i`` on; letters are tried in their order."""
        letters = []
        while i < len(self.turns) or left:
            cost = self.cost[i][left]
            if i < len(self.turns) and cost == 2 + self.cost[i + 1][left]:
                letters.append("D")
                i += 1
            elif left and cost == 5 + self.cost[i][left - 1]:
                letters.append("I")
                left -= 1
            else:
                letters.append("K" if self.turns[i].lower() == self.role(left) else "R")
                i, left = i + 1, left - 1
        return "".join(letters)


@lru_cache(maxsize=50_000)
def align(turns: str, before: str) -> dict[str, tuple[int, str]]:
    """The cheapest edits of some turns after ``before``: by the role they end with, cost and audit."""
    n = len(turns)
    found = {before: (2 * n, "D" * n)}
    bound = _incumbent(turns, before)
    for end in (USER, ASSISTANT):
        table = _Table(turns, end, bound)
        lengths = [left for left in range(table.longest + 1) if (table.role(left) == _next_role(before) if left else end == before)]
        # Where the next turn starts, how many roles follow, and what was done before: a system turn may come first.
        starts = [(0, left, 0, "") for left in lengths]
        if before == NOTHING:
            starts += [
                (i + 1, left, 2 * i + _staying(turn, SYSTEM), "D" * i + "K")
                for i, turn in enumerate(turns) if turn.lower() == SYSTEM for left in lengths
            ]
        costs = [cost + table.cost[i][left] for i, left, cost, _ in starts]
        least = min(costs, default=NEVER)
        if least < NEVER:
            found[end] = least, min(done + table.audit(i, left) for cost, (i, left, _, done) in zip(costs, starts) if cost == least)
    if before == NOTHING:
        kept = [(2 * (n - 1) + _staying(turn, SYSTEM), "D" * i + "K" + "D" * (n - i - 1)) for i, turn in enumerate(turns) if turn.lower() == SYSTEM]
        if kept:
            found[SYSTEM] = min(kept)
    return found


def edit(turns: list[tuple[str, str]], audit: str, before: str) -> Iterator[tuple[str, str, str]]:
    """The edited turns as role, text and the letter of their edit."""
    rows = iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter != "D":
            before = role[:1] if letter == "K" else _next_role(before)
            yield role if letter == "K" else NAMES[before], text, letter


class _Conversation:
    """What is known of a conversation after some of its turns."""

    def __init__(self, conv_id, at_once: int):
        self.conv_id, self.at_once = conv_id, at_once
        self.ways = {NOTHING: (0, "", sha256())}
        self.turns: list[tuple[str, str]] = []
        self.letters: list[str] = []
        self.first = self.last = None
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.initial = None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        initial, body = role[:1], text.rstrip(WHITE)
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        letter = initial if initial in ("s", "u", "a") else "x"
        if not body:
            self.blank += 1
            letter = GONE
        elif repeated:
            self.duplicate += 1
            letter = GONE
        elif body[-1] not in ".!?":
            self.truncated += 1
            letter = letter.upper()
        self.turns.append((role, text))
        self.letters.append(letter)
        if len(self.turns) == self.at_once:
            self.settle((SYSTEM, USER, ASSISTANT, NOTHING))

    def settle(self, ends: tuple[str, ...]) -> None:
        """Extend the best ways over the turns held, to each of the given ends."""
        letters, best = "".join(self.letters), {}
        for before, (cost, audit, _) in self.ways.items():
            for end, (more, edits) in align(letters, before).items():
                way = (cost + more, audit + edits, before, len(edits))
                if end in ends and (end not in best or way < best[end]):
                    best[end] = way
        ways = {}
        for end, (cost, audit, before, edits) in best.items():
            digest = self.ways[before][2].copy()
            parts = [f"{role}:{text}" for role, text, _ in edit(self.turns, audit[len(audit) - edits :], before)]
            if parts:
                digest.update(("\n" * (before != NOTHING) + "\n".join(parts)).encode())
            ways[end] = cost, audit, digest
        self.ways, self.turns, self.letters = ways, [], []

    def result(self) -> tuple:
        self.settle((NOTHING, ASSISTANT))
        cost, audit, digest = min(self.ways.values(), key=lambda way: way[:2])
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit, digest.hexdigest()


def _in_order(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Every conversation's rows together and in order, with a mark on those whose role and text came before."""
    rows = turns.select(
        F.col(conversation).alias("id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    same = Window.partitionBy("id", "role", "text").orderBy("turn")
    marked = rows.repartition("id").withColumn("repeated", F.row_number().over(same) > 1)
    return marked.sortWithinPartitions("id", "turn", "role", "text", "repeated")


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         at_once: int = TURNS) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair, and a digest of the repaired turns.

    Turns are taken by number, null first, ties by role and text. Returns the
    conversation's id, ``gaps`` (numbers missing between the first and last
    turn), ``blank``, ``duplicate`` and ``truncated`` (turns by their first
    fault), ``illegal`` (neighbours whose roles can't follow each other),
    ``cost``, ``audit`` (an edit's initial per turn kept, changed, deleted or
    inserted) and ``repaired_sha256`` (of the turns as ``role:text``, a line
    break between them). A null role or text reads as empty; rows without a
    conversation's id form one of their own. Other columns are left out.
    ``at_once`` turns share a table; the result doesn't depend on it.
    """
    prepare_workers(turns.sparkSession)
    rows = _in_order(turns, conversation, turn, role, text)
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, {RESULT}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []

        def results() -> pa.RecordBatch:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*done), kinds)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            kinds = [batch.schema.field("id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or conv_id != now.conv_id:
                    if now:
                        done.append(now.result())
                    now = _Conversation(conv_id, at_once)
                now.add(*row)
            if len(done) >= RESULT_ROWS:
                yield results()
        if now:
            done.append(now.result())
            yield results()

    names = ["id", *(field.split()[0] for field in RESULT.split(", "))]
    return rows.mapInArrow(run, schema).withColumnRenamed("id", conversation)


def repaired_turns(turns: DataFrame, repairs: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations, a row per turn: id, ``place`` from 0, ``role``, ``text`` and ``edit``.

    ``repairs`` is what :func:`repair_conversations` gives for the same turns.
    """
    prepare_workers(turns.sparkSession)
    rows = _in_order(turns, conversation, turn, role, text).select("id", F.lit(1).alias("part"), "turn", "role", "text")
    audits = repairs.select(F.col(conversation).alias("id"), F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = audits.union(rows).repartition("id").sortWithinPartitions("id", "part", "turn", "role", "text")
    names = ["id", "place", "role", "text", "edit"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, audit, at, place, before = None, "", 0, 0, NOTHING
        for batch in batches:
            kinds, found = [batch.schema.field("id").type, pa.int64(), *[pa.string()] * 3], []

            def apply(letters: str, held: list[tuple[str, str]]) -> None:
                nonlocal place, before
                for new_role, new_text, letter in edit(held, letters, before):
                    found.append((now, place, new_role, new_text, letter))
                    place, before = place + 1, new_role[:1]

            for conv_id, part, _, old_role, old_text in zip(*(column.to_pylist() for column in batch.columns)):
                if part == 0:
                    now, audit, at, place, before = conv_id, old_text, 0, 0, NOTHING
                    continue
                end = at
                while audit[end] == "I":
                    end += 1
                end += 1
                while end < len(audit) and audit[end] == "I":  # behind a turn as well: the last one has no other place
                    end += 1
                apply(audit[at:end], [(old_role, old_text)])
                at = end
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), kinds)], names)

    id_type = both.schema["id"].dataType.simpleString()
    return both.mapInArrow(run, f"id {id_type}, place long, role string, text string, edit string").withColumnRenamed("id", conversation)

"""Repairing the structure of conversations at the least cost.

A sound conversation may open with a system turn; then user and assistant
alternate, and the assistant speaks last.  Blank and repeated turns must go.
Finding the cheapest edits is a search for a lightest derivation: an item says
that the first ``n`` turns are dealt with and which role may follow, and each
edit deduces another item at a price.  Items leave an agenda by price and then
by the letters of their edits, so each is final when it is taken (Knuth's
generalisation of Dijkstra's algorithm); the search ends with the first item
that covers all turns and may end a conversation.  Edits never make an item
lighter and keep the order of two derivations of one item, which is what the
method asks for.

Long conversations are searched in spans.  At a span's end only the best way
to each of four items matters, so memory does not grow with a conversation.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.sources.storage import materialize

KEEP, REROLE, INSERT, DELETE = "K", "R", "I", "D"
REROLE_COST, INSERT_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
# Turns searched at a time.
SPAN = 512
# Rows that leave a task together.
BATCH = 4096

# What has been said so far, and the state after the only one of user and assistant that may speak next.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FOLLOWS = {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_USER: AFTER_ASSISTANT, AFTER_ASSISTANT: AFTER_USER}
ROLES = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
COMPLETE = {START, AFTER_ASSISTANT}
SOUND_PAIRS = {"su", "ua", "au"}
BLANKS = " \t\n\x0b\x0c\r"


class Turn(NamedTuple):
    """What the search needs to know of a turn: the first letter of its role and what is wrong with it."""

    initial: str
    unusable: bool
    truncated: bool


def speak(state: int, initial: str) -> int | None:
    """The state after a turn of a role with this first letter; None if it may not speak now."""
    if initial == "s":
        return AFTER_SYSTEM if state == START else None
    follows = FOLLOWS[state]
    return follows if initial and ROLES[follows].startswith(initial) else None


def lightest(turns: list[Turn], known: dict[int, tuple[int, str]], final: bool) -> dict[int, tuple[int, str]]:
    """Cost and edits of the best way through some turns to each state; only to the best complete one if ``final``.

    ``known`` has the cost and edits with which each state is reached before them.
    """
    agenda = [(cost, audit, 0, state) for state, (cost, audit) in known.items()]
    heapify(agenda)
    done, reached = set(), {}
    while agenda:
        cost, audit, at, state = heappop(agenda)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns):
            if final and state in COMPLETE:
                return {state: (cost, audit)}
            reached[state] = cost, audit
        else:
            initial, unusable, truncated = turns[at]
            heappush(agenda, (cost + DELETE_COST, audit + DELETE, at + 1, state))
            if not unusable:
                stays = cost + truncated * TRUNCATED_COST
                heappush(agenda, (stays + REROLE_COST, audit + REROLE, at + 1, FOLLOWS[state]))
                after = speak(state, initial)
                if after is not None:
                    heappush(agenda, (stays, audit + KEEP, at + 1, after))
        heappush(agenda, (cost + INSERT_COST, audit + INSERT, at, FOLLOWS[state]))
    return reached


class Search:
    """The repair of one conversation whose turns arrive in order."""

    def __init__(self):
        self.known, self.held, self.settled = {START: (0, "")}, [], []

    def add(self, turn: Turn) -> None:
        self.held.append(turn)
        if len(self.held) == SPAN:
            found = lightest(self.held, self.known, final=False)
            common = os.path.commonprefix([audit for _, audit in found.values()])
            self.known = {state: (cost, audit[len(common):]) for state, (cost, audit) in found.items()}
            self.settled.append(common)
            self.held = []

    def finish(self) -> tuple[int, str]:
        (cost, audit), = lightest(self.held, self.known, final=True).values()
        return cost, "".join([*self.settled, audit])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_PLAN = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                   ("audit", pa.string())])
_TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                    ("edit", pa.string())])
_HASHES = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def _plan(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, own in groupby(rows, key=lambda row: row[0]):
        search, before = Search(), None
        blank = duplicate = truncated = illegal = distinct = 0
        first = last = None
        for _, turn, initial, is_blank, is_truncated, seen, copies in own:
            if copies and turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            for copy in range(copies):
                repeated = not is_blank and (seen or copy > 0)
                cut = is_truncated and not repeated
                blank, duplicate, truncated = blank + is_blank, duplicate + repeated, truncated + cut
                illegal += before is not None and before + initial not in SOUND_PAIRS
                before = initial
                search.add(Turn(initial, is_blank or repeated, cut))
        yield conversation, last - first + 1 - distinct if distinct else 0, blank, duplicate, truncated, illegal, *search.finish()


def _apply(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, own in groupby(rows, key=lambda row: row[0]):
        edits, state, position = iter(next(own)[1]), START, 0
        for edit in edits:
            _, _, turn, role, text = (None,) * 3 + ("", "") if edit == INSERT else next(own)
            if edit == DELETE:
                continue
            state = speak(state, role[:1]) if edit == KEEP else FOLLOWS[state]
            yield conversation, position, turn, role if edit == KEEP else ROLES[state], text, edit
            position += 1
        for _ in own:  # every turn has an edit; this only uses up the group
            raise ValueError(f"conversation {conversation} has changed since its repair was planned")


def _hash(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, own in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256()
        for _, position, _, role, text, _ in own:
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        yield conversation, digest.hexdigest()


def _streamed(step, schema: pa.Schema):
    return lambda batches: _batches(step(_rows(batches)), schema)


def _ordered(rows: DataFrame, *before: str) -> DataFrame:
    """Each conversation within one task, by turn; turns of one number by role and a hash of their text."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *before, F.col("turn").asc_nulls_first(), "role", "text_key")


def _turns(turns: DataFrame) -> DataFrame:
    """The columns of ``turns`` that count, with a blank for a null role or text."""
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).withColumn("text_key", F.xxhash64("text"))


def repair_plans(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of ``turns(conv_id, turn, role, text)``, and its cheapest repair.

    Turns count in the order of ``turn``, those without a number first, and
    those of one number by role.  Per ``conv_id``: numbers missing between the
    first and the last (``gaps``); turns that are ``blank``, else ``duplicate``
    (same role and text as an earlier one), else ``truncated`` (no final mark
    at the end); neighbours whose roles may not follow each other
    (``illegal``); the ``cost`` and the edits' letters (``audit``) of the
    repair, the first in the alphabet of equally cheap ones.  A null role or
    text counts as a blank.  With ``conversations(conv_id)`` those without any
    turn are listed too.

    Texts stay where they are: only their marks travel, repeated turns as one row.
    """
    said = F.rtrim("text", F.lit(BLANKS))
    marked = _turns(turns).select("conv_id", "turn", "role", "text_key", (said == "").alias("blank"),
                                  ((said != "") & ~F.right(said, F.lit(1)).isin(*".!?")).alias("truncated"))
    counted = marked.groupBy(marked.columns).agg(F.count("*").alias("copies"))
    same = Window.partitionBy("conv_id", "role", "text_key").orderBy(F.col("turn").asc_nulls_first())
    counted = counted.withColumn("seen", F.row_number().over(same) > 1)
    if conversations is not None:
        empty = conversations.select(F.col("conv_id").cast("long")).distinct()
        counted = counted.unionByName(empty.select(
            "conv_id", F.lit("").alias("role"), F.lit(0).alias("text_key"), *(F.lit(False).alias(c) for c in ("blank", "truncated", "seen")),
            F.lit(0).alias("copies"), F.lit(None).alias("turn")))
    return _ordered(counted).select("conv_id", "turn", F.left("role", F.lit(1)), "blank", "truncated", "seen", "copies").mapInArrow(
        _streamed(_plan, _PLAN),
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that ``plans`` leave, with new roles and added turns of empty text.

    ``conv_id``, ``position`` (from 0), ``turn`` (null for added ones),
    ``role``, ``text`` and ``edit``.  The turns of a conversation leave one
    task together and in order.
    """
    rows = _turns(turns).withColumn("is_turn", F.lit(True)).unionByName(
        plans.select("conv_id", "audit", F.lit(False).alias("is_turn")), allowMissingColumns=True)
    return _ordered(rows, "is_turn").select("conv_id", "audit", "turn", "role", "text").mapInArrow(
        _streamed(_apply, _TURNS), "conv_id long, position long, turn long, role string, text string, edit string")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The plan of each conversation (see ``repair_plans``) with a checksum of the repaired turns, ``role:text`` line by line."""
    plans = materialize(repair_plans(turns, conversations), "repair-plans")
    hashes = repaired_turns(turns, plans).mapInArrow(_streamed(_hash, _HASHES), "conv_id long, repaired_sha256 string")
    return plans.join(hashes, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)))

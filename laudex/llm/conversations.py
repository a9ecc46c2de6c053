"""Repairs the turn structure of conversations with the fewest and cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns in pairs. Turns that
are blank, or that repeat the role and text of an earlier turn, must go. The other turns can be kept,
deleted or given another role, and missing turns can be added without text.

:func:`repair_plans` finds each conversation's cheapest edits by a depth-first branch and bound. It
reads one short code for each turn, in order, and never holds a text. :func:`repaired_turns` and
:func:`repair_digests` then stream the turns past their plan, so a task's memory does not grow with
a conversation's texts, only by some bytes for each of its turns.

Conventions for odd rows: a null role or text counts as empty. Turns are put in order by turn number
(nulls first), then role, then text, so repeated turn numbers have a fixed order. Turns with a null
``conv_id`` form one conversation. An empty table gives no rows, and further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST = 2, 5, 1
#: What it costs to leave a turn in that breaks off.
TRUNCATED_COST = 5

SPACES = " \t\n\x0b\f\r"
#: Initials of the roles with a place in the grammar; any other role has the code 3.
ROLES = "sua"
SOUND, TRUNCATED, DUPLICATE, BLANK = 0, 4, 8, 12

# How far a repaired conversation has come: nothing yet, or after a system, user or assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: The state after the turn that a change of role or an added turn makes, by the state before it.
NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
#: The state after a turn kept as it is, by the state before it and the turn's role; None where it can't stand.
KEPT = (
    (AFTER_SYSTEM, AFTER_USER, None, None),
    (None, AFTER_USER, None, None),
    (None, None, AFTER_ASSISTANT, None),
    (None, AFTER_USER, None, None),
)
NAMES = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}

PLAN_SCHEMA = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
PLAN_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _choices(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: the edit, its cost and the state after it, in the edits' order."""
    yield DELETE, DELETE_COST, state
    if code < DUPLICATE:
        extra = TRUNCATED_COST if code >= TRUNCATED else 0
        if KEPT[state][code % 4] is not None:
            yield KEEP, extra, KEPT[state][code % 4]
        yield REROLE, REROLE_COST + extra, NEXT[state]


def _suffix_bounds(codes: bytes) -> np.ndarray:
    """The least that the turns from each place on can cost, by the state before them."""
    bounds = np.empty((len(codes) + 1, 4), dtype=np.int64)
    ahead = [0, 2 * INSERT_COST, INSERT_COST, 0]
    bounds[-1] = ahead
    for place in range(len(codes) - 1, -1, -1):
        here = [min(cost + ahead[after] for _, cost, after in _choices(codes[place], state)) for state in range(4)]
        for _ in range(2):
            here = [min(here[state], INSERT_COST + here[NEXT[state]]) for state in range(4)]
        bounds[place] = ahead = here
    return bounds


def cheapest_repair(codes: bytes) -> tuple[int, str]:
    """The least cost of a repair and its edits' initials; of equally cheap repairs, the first by ASCII.

    ``codes`` holds one number for each turn: its fault plus the place of its role in :data:`ROLES`.
    """
    bounds = _suffix_bounds(codes)
    best_cost, best = int(bounds[0, START]), None
    cheapest = np.full((len(codes) + 1, 4), np.iinfo(np.int64).max)
    stack = [(0, START, 0, None)]
    while stack:
        place, state, cost, trail = stack.pop()
        # Paths are tried in the order of their edits. So an earlier path to the same place and state
        # that cost no more also has the smaller audit, and the first full path at the least cost wins.
        if best is not None or cost + bounds[place, state] > best_cost or cost >= cheapest[place, state]:
            continue
        cheapest[place, state] = cost
        if place == len(codes) and state in (START, AFTER_ASSISTANT):
            best = trail
            if trail is None:
                break
            continue
        moves = [(INSERT, place, NEXT[state], cost + INSERT_COST)]
        if place < len(codes):
            moves += [(edit, place + 1, after, cost + price) for edit, price, after in _choices(codes[place], state)]
        for edit, *node, total in sorted(moves, reverse=True):
            stack.append((*node, total, (edit, trail)))
    edits = []
    while best is not None:
        edit, best = best
        edits.append(edit)
    return best_cost, "".join(reversed(edits))


def _judge(codes: bytes) -> tuple[int, int, int, int, int, str]:
    """How many turns are blank, repeated and broken off, how many neighbours don't fit, and the repair."""
    array = np.frombuffer(codes, dtype=np.uint8)
    faults, roles = array - array % 4, array % 4
    pairs = roles[:-1] * 4 + roles[1:]
    legal = np.isin(pairs, [ROLES.index(a) * 4 + ROLES.index(b) for a, b in ("su", "ua", "au")])
    counts = [int((faults == fault).sum()) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    return (*counts, int((~legal).sum()), *cheapest_repair(codes))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation; its turns follow each other, the first one with ``place`` 1."""
    judge = lru_cache(maxsize=1 << 14)(_judge)  # most conversations share their codes with many others
    schema = None
    rows: list[tuple] = []
    codes, conv, turns = bytearray(), None, [None, None, 0]

    def finished() -> tuple:
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns[2] else 0
        key = bytes(codes)
        return (conv, gaps, *(judge(key) if len(key) <= 64 else _judge(key)))

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        if schema is None:
            names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
            schema = pa.schema([("conv_id", batch.schema.field(0).type), *((n, pa.int64()) for n in names), ("audit", pa.string())])
        for next_conv, place, turn, code in zip(*(column.to_pylist() for column in batch.columns)):
            if place == 1:
                if codes:
                    rows.append(finished())
                codes, conv, turns = bytearray(), next_conv, [turn, turn, 0]
            codes.append(code)
            if turn is not None:
                if turns[2] == 0:
                    turns = [turn, turn, 1]
                elif turn != turns[1]:
                    turns[1:] = turn, turns[2] + 1
        if rows:
            yield packed()
            rows = []
    if codes:
        rows.append(finished())
        yield packed()


def _clean(turns: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *text)


def _code(repeat: Column) -> Column:
    trimmed = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(trimmed == "", BLANK)
        .when(repeat, DUPLICATE)
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    role = F.instr(F.lit(ROLES), F.left("role", F.lit(1)))
    return fault + F.when((F.col("role") == "") | (role == 0), 3).otherwise(role - 1)


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``gaps`` counts missing turn numbers. ``blank``, ``duplicate`` and ``truncated`` count turns by their
    first fault, ``illegal`` neighbours whose roles can't follow each other. ``cost`` and ``audit`` are
    the price and the initials of the cheapest edits: delete, insert, keep and change of role.
    """
    order = ("turn", "role", "text")
    # One shuffle by conversation serves both windows.
    rows = _clean(turns).repartition("conv_id")
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    rows = rows.withColumn("repeat", repeat)
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    rows = rows.select("conv_id", place.alias("place"), "turn", _code(F.col("repeat")).alias("code"))
    rows = rows.sortWithinPartitions("conv_id", "place")
    return rows.mapInArrow(_plans, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {PLAN_SCHEMA}")


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Every conversation's plan, followed by its turns in order."""
    rows = _clean(turns).unionByName(plans.select("conv_id", *PLAN_COLUMNS), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("cost").isNull(), "turn", "role", "text")
    return rows.select("conv_id", "role", "text", *PLAN_COLUMNS)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each conversation its plan's row, then ``(edit, role, text)`` of every turn that it has afterwards."""
    audit, place, state = "", 0, START

    def inserted() -> Iterator[tuple]:
        nonlocal place, state
        while place < len(audit) and audit[place] == INSERT:
            place, state = place + 1, NEXT[state]
            yield INSERT, NAMES[state], ""

    for batch in batches:
        for conv, role, text, *plan in zip(*(column.to_pylist() for column in batch.columns)):
            if plan[-1] is not None:
                yield from inserted()
                audit, place, state = plan[-1], 0, START
                yield (conv, *plan)
                continue
            yield from inserted()
            edit, place = audit[place], place + 1
            if edit == KEEP:
                state = KEPT[state][ROLES.index(role[0])]
                yield edit, role, text
            elif edit == REROLE:
                state = NEXT[state]
                yield edit, NAMES[state], text
    yield from inserted()


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of ``plans``: ``conv_id``, ``place`` (from 1), ``role``, ``text`` and ``edit``."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows, size = ["conv_id", "place", "role", "text", "edit"], [], 0
        conv, place = None, 0
        for row in _edited(batches):
            if len(row) > 3:
                conv, place = row[0], 0
                continue
            edit, role, text = row
            place, size = place + 1, size + len(text)
            rows.append((conv, place, role, text, edit))
            if len(rows) == 10_000 or size > 1 << 24:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    return _with_plans(turns, plans).mapInArrow(run, f"conv_id {kind}, place long, role string, text string, edit string")


def repair_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The ``plans`` with ``repaired_sha256``: the SHA-256 of the repaired turns as ``role:text`` lines."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows, plan, digest, line = ["conv_id", *PLAN_COLUMNS, "repaired_sha256"], [], None, None, ""
        for row in _edited(batches):
            if len(row) == 3:
                digest.update(f"{line}{row[1]}:{row[2]}".encode())
                line = "\n"
                continue
            if plan is not None:
                rows.append((*plan, digest.hexdigest()))
            plan, digest, line = row, hashlib.sha256(), ""
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
                rows = []
        if plan is not None:
            rows.append((*plan, digest.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    return _with_plans(turns, plans).mapInArrow(run, f"conv_id {kind}, {PLAN_SCHEMA}, repaired_sha256 string")

"""Repairing the turn structure of conversations at the lowest cost.

A well-formed conversation is empty, or has an optional system turn and then
pairs of a user's and an assistant's turn. A generalised LR parser reads the
turns as they are and, beside them, every edit: it deletes a turn, gives it
another role or inserts an empty one. All stacks that are still possible form
one graph; stacks that have become equal are merged into the cheapest, and
among equally cheap ones into the one whose list of edits comes first.

Texts take no part in the parse. It runs over short rows, streamed in order of
conversation and turn, and its edits then meet the texts in a join by row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}

# The parser's tables for the role grammar
#   Turns -> Opening user assistant | Turns user assistant        Opening -> system | (nothing)
# Roles stand as their initials. States: 0 start, 1 system, 2 Opening, 3 and 4 its user and assistant,
# 5 Turns, 6 and 7 their next user and assistant.
SHIFT = {(0, "s"): 1, (2, "u"): 3, (3, "a"): 4, (5, "u"): 6, (6, "a"): 7}
COMPLETE = {1: ("Opening", 1), 4: ("Turns", 3), 7: ("Turns", 3)}
GOTO = {(0, "Opening"): 2, (0, "Turns"): 5}
ACCEPTING = {0, 5}

_BLANKS = " \t\n\x0b\x0c\r"
_ROWS_PER_BATCH = 8192
_EDITS = "conv_id long, place long, id long, turn long, edit string, role string, fault string, illegal boolean, cost long"
_SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Stack(NamedTuple):
    """A top of the stack graph: its state and the rest below, which other tops may share."""

    state: int
    below: Stack | None


START = Stack(0, None)


def read_role(stack: Stack, role: str) -> Stack | None:
    """The stack after one more turn, None if the grammar forbids it here."""
    if stack.state == 0 and role == "u":
        stack = Stack(GOTO[0, "Opening"], stack)
    after = SHIFT.get((stack.state, role))
    if after is None:
        return None
    stack = Stack(after, stack)
    if after in COMPLETE:
        symbol, length = COMPLETE[after]
        for _ in range(length):
            stack = stack.below
        stack = Stack(GOTO[stack.state, symbol], stack)
    return stack


@lru_cache(None)
def insertions(stack: Stack) -> dict[Stack, str]:
    """Every stack that inserted turns lead to, with the fewest of them, as initials."""
    found = {stack: ""}
    for at in (queue := [stack]):
        for role in ROLES:
            after = read_role(at, role)
            if after is not None and after not in found:
                found[after] = found[at] + role
                queue.append(after)
    return found


class Move(NamedTuple):
    """The way over one turn: what it adds to cost and edits, the inserted turns' initials and the turn's new role."""

    cost: int
    edits: str
    inserted: str
    role: str | None


@lru_cache(None)
def moves(stack: Stack, role: str, fault: str | None) -> dict[Stack, Move]:
    """The best move over a turn to every stack it can lead to."""
    best: dict[Stack, Move] = {}

    def offer(after: Stack | None, move: Move) -> None:
        if after is not None and (after not in best or move[:2] < best[after][:2]):
            best[after] = move

    for at, inserted in insertions(stack).items():
        cost, edits = INSERT_COST * len(inserted), INSERT * len(inserted)
        offer(at, Move(cost + DELETE_COST, edits + DELETE, inserted, None))
        if fault in ("blank", "duplicate"):
            continue
        cost += TRUNCATED_COST if fault == "truncated" else 0
        offer(read_role(at, role), Move(cost, edits + KEEP, inserted, role))
        for other in ROLES:
            offer(read_role(at, other), Move(cost + REROLE_COST, edits + REROLE, inserted, other))
    return best


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[list[Move], str]:
    """One move for each turn (initial of its role, fault), and the turns to insert at the end.

    Instead of its whole list of edits, a top carries the list's rank among
    those of all tops. That is enough to compare them: all lists have taken in
    the same number of turns, so none is the beginning of another.
    """
    tops = {START: (0, 0)}
    history: list[dict[Stack, tuple[Stack, Move]]] = []
    for role, fault in turns:
        best: dict[Stack, tuple] = {}
        for stack, (cost, rank) in tops.items():
            for after, move in moves(stack, role, fault).items():
                way = (cost + move.cost, rank, move.edits)
                if after not in best or way < best[after][0]:
                    best[after] = (way, stack, move)
        ranks = {key: i for i, key in enumerate(sorted({way[1:] for way, _, _ in best.values()}))}
        tops = {after: (way[0], ranks[way[1:]]) for after, (way, _, _) in best.items()}
        history.append({after: (stack, move) for after, (_, stack, move) in best.items()})
    ends = [(cost + INSERT_COST * len(inserted), rank, len(inserted), inserted, stack)
            for stack, (cost, rank) in tops.items() for at, inserted in insertions(stack).items() if at.state in ACCEPTING]
    *_, last, stack = min(ends)
    chosen = []
    for step in reversed(history):
        stack, move = step[stack]
        chosen.append(move)
    return chosen[::-1], last


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[dict]]]:
    """The rows of one conversation after another from sorted batches."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and rows[0]["conv_id"] != row["conv_id"]:
                yield rows[0]["conv_id"], rows
                rows = []
            rows.append(row)
    if rows:
        yield rows[0]["conv_id"], rows


def _edits_of(conv_id: int | None, rows: list[dict]) -> Iterator[tuple]:
    seen: set[bytes] = set()
    for row in rows:
        if row["fault"] != "blank" and row["content"] in seen:
            row["fault"] = "duplicate"
        seen.add(row["content"])
    chosen, last = cheapest_edits([(row["role"][:1], row["fault"]) for row in rows])
    place, before = 0, None
    for row, move in zip(rows, chosen):
        for role in move.inserted:
            yield conv_id, place, -1 - place, None, INSERT, ROLES[role], None, False, INSERT_COST
            place += 1
        edit, initial = move.edits[-1], row["role"][:1]
        role = ROLES[move.role] if edit == REROLE else row["role"]
        illegal = before is not None and before + initial not in ("su", "ua", "au")
        yield conv_id, place, row["id"], row["turn"], edit, role, row["fault"], illegal, move.cost - INSERT_COST * len(move.inserted)
        place, before = place + 1, initial
    for role in last:
        yield conv_id, place, -1 - place, None, INSERT, ROLES[role], None, False, INSERT_COST
        place += 1


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns`` well-formed.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. A conversation's rows are taken by ``turn``, nulls first, equal
    turns by role and content. A null role or text is read as one space, a null
    ``conv_id`` is a conversation of its own, and a role's initial decides what
    the role is. A turn's ``fault`` is ``blank`` (white space only),
    ``duplicate`` (role and text occurred before) or ``truncated`` (its last
    visible character is none of ``.!?``), the first that applies.

    Returns one row per edit: ``conv_id``, ``place`` (from 0), ``turn`` (null if
    inserted), ``edit`` (K keep, R rerole, D delete, I insert), ``role`` and
    ``text`` as repaired, ``fault``, ``illegal`` (the turn may not follow the
    one before it) and ``cost``. An empty table gives no rows.
    """
    space = F.lit(" ")
    turns = turns.select(F.monotonically_increasing_id().alias("id"), F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    turns = stored(turns, "turns")
    visible = F.rtrim("text", F.lit(_BLANKS))
    fault = F.when(visible == "", "blank").when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated")
    content = F.unhex(F.sha2(F.concat(F.length("role"), space, "role", "text"), 256))
    short = turns.select("id", "conv_id", "turn", "role", fault.alias("fault"), content.alias("content"))
    schema = _arrow(_EDITS)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batched((row for conversation in _conversations(batches) for row in _edits_of(*conversation)), schema)

    edits = short.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "content").mapInArrow(edit, _EDITS)
    text = F.coalesce("text", F.lit("")).alias("text")
    return edits.join(turns.select("id", "text"), "id", "left").select(
        "conv_id", "place", "turn", "edit", "role", text, "fault", "illegal", "cost")


def summarize_repairs(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: its faults, and what its repair came to.

    ``gaps`` counts the turn numbers missing between the smallest and the
    largest, ``audit`` lists the edits, and ``repaired_sha256`` is the digest of
    the repaired turns as lines of ``role:text``. The texts are streamed in
    order, so even the longest conversation is never held whole. A conversation
    without turns has zeros, an empty audit and the digest of an empty text.
    """
    schema = _arrow(_SUMMARY)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        total = None
        for batch in batches:
            for row in batch.to_pylist():
                if total is None or total.conv_id != row["conv_id"]:
                    if total is not None:
                        yield total.row()
                    total = _Summary(row["conv_id"])
                total.add(row)
        if total is not None:
            yield total.row()

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    found = ordered.mapInArrow(lambda batches: _batched(rows(batches), schema), _SUMMARY)
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    missing = {name: F.lit(0) for name in schema.names[1:7]} | {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return every.join(found, every["conv_id"].eqNullSafe(found["conv_id"]), "left").select(
        every["conv_id"], *[F.coalesce(name, value).alias(name) for name, value in missing.items()])


class _Summary:
    """Running totals of one conversation."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = None
        self.audit: list[str] = []
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, row: dict) -> None:
        if row["fault"]:
            self.faults[row["fault"]] += 1
        self.illegal += row["illegal"]
        self.cost += row["cost"]
        self.audit.append(row["edit"])
        if row["turn"] is not None and row["turn"] != self.last:
            self.first = row["turn"] if self.first is None else self.first
            self.last = row["turn"]
            self.turns += 1
        if row["edit"] != DELETE:
            self.digest.update(f"{chr(10) if self.lines else ''}{row['role']}:{row['text']}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())

"""Repair of damaged conversations at the least cost.

A whole conversation is an optional system turn followed by pairs of a user
and an assistant turn.  Turns can be kept, given another role, deleted or
inserted; the cheapest edits are wanted, and of equally cheap ones those whose
audit (the initials of the edits in order) comes first.

What matters of a conversation so far is only one of four states, so the costs
of a run of turns form a 4 x 4 table, and tables of neighbouring runs combine
like matrices with minimum and plus.  Combining over distances of 1, 2, 4, ...
turns gives the least cost from every turn to the end.  In the graph of the
edits that reach it, every node's out-going edits are ranked by their initials,
and pointers to the next node are doubled to follow the least path.  An initial
never leads from one node to two others, so ranks of one initial settle the
order of whole audits.

All conversations are sorted together and cut into blocks of rows, so a long
conversation is spread over many tasks.  For one that crosses blocks, the cost
tables of its pieces are combined first, and each piece is then solved for
every state in which it can be entered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import Workspace

#: Rows of one block are 2 ** BLOCK_BITS at most.
BLOCK_BITS = 14

#: States by the last role: nothing yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

#: The state that a role leads to, by the state before it; other roles cannot be kept there.
KEPT = np.full((4, 4), -1)
KEPT[START, SYSTEM], KEPT[[START, SYSTEM, ASSISTANT], USER], KEPT[USER, ASSISTANT] = SYSTEM, USER, ASSISTANT

#: The only state that an inserted turn or a changed role can lead to.
NEXT = np.array([USER, USER, ASSISTANT, USER])
NEW_ROLE = {USER: "user", ASSISTANT: "assistant"}

RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
NEVER = 1 << 40

#: Cost of ending a conversation in a state, and the edits that it takes.
END_COSTS = [0, 2 * INSERT, INSERT, 0]
END_EDITS = ["", "II", "I", ""]

TURN = ["conv_id", "turn", "role", "digest"]
WORD = r"[^\x20\x09-\x0D]"
CLOSED = r"[.!?][\x20\x09-\x0D]*\z"


def _min_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.minimum((a[..., :, :, None] + b[..., None, :, :]).min(axis=-2), NEVER)


def _inserts() -> np.ndarray:
    step = np.full((4, 4), NEVER)
    step[range(4), range(4)] = 0
    step[range(4), NEXT] = INSERT
    return _min_plus(step, step)


def _turn_costs(rows: pa.Table) -> np.ndarray:
    """Per row, the cost of every edit of it from each state: delete, keep, change the role."""
    role = rows.column("state").to_numpy()
    cut = np.where(rows.column("truncated").to_numpy(zero_copy_only=False), TRUNCATED, 0)
    fixed = rows.column("repeats").to_numpy() * DELETE
    free = ~rows.column("doomed").to_numpy(zero_copy_only=False)
    costs = np.full((len(role), 3, 4), NEVER)
    costs[:, 0] = (fixed + DELETE)[:, None]
    costs[:, 1] = np.where(free[:, None] & (KEPT.T[role] >= 0), (fixed + cut)[:, None], NEVER)
    costs[:, 2] = np.where(free, fixed + cut + RENAME, NEVER)[:, None]
    return costs


def _cost_tables(rows: pa.Table, last: np.ndarray) -> np.ndarray:
    """Per row, the least cost between the state before it and the state after the last row of its piece."""
    delete, keep, rename = _turn_costs(rows).transpose(1, 0, 2)
    role, every = rows.column("state").to_numpy(), np.arange(4)
    table = np.full((len(role), 4, 4), NEVER)
    table[:, every, every] = delete
    table[:, every, NEXT] = np.minimum(table[:, every, NEXT], rename)
    for state in range(4):
        to = KEPT[state][role]
        at = np.flatnonzero(to >= 0)
        table[at, state, to[at]] = np.minimum(table[at, state, to[at]], keep[at, state])
    table = _min_plus(np.broadcast_to(_inserts(), table.shape), table)

    step, place = 1, np.arange(len(role))
    while (at := np.flatnonzero(place + step <= last)).size:
        table[at] = _min_plus(table[at], table[at + step])
        step *= 2
    return table


def _pieces(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """First rows of the conversations of a sorted block, and for every row the last one of its conversation."""
    first = np.flatnonzero(rows.column("first").to_numpy(zero_copy_only=False))
    sizes = np.diff(np.append(first, rows.num_rows))
    return first, np.repeat(first + sizes - 1, sizes)


def _sorted_block(rows: pa.Table) -> pa.Table:
    """The rows of a block in order, marking where a conversation (or the rest of one) begins."""
    rows = rows.sort_by("place")
    conversation = rows.column("conversation").combine_chunks().dictionary_encode().indices.to_numpy()
    return rows.append_column("first", pa.array(np.append(True, conversation[1:] != conversation[:-1])[: len(conversation)]))


def _piece_costs(rows: pa.Table) -> pa.Table:
    rows = _sorted_block(rows)
    first, last = _pieces(rows)
    tables = _cost_tables(rows, last)[first].reshape(len(first), 16)
    return pa.Table.from_arrays(
        [*(rows.column(c).take(pa.array(first)) for c in ("conversation", "block")), pa.array(list(tables), pa.list_(pa.int64()))],
        ["conversation", "block", "costs"],
    )


def _costs_behind(pieces: pa.Table) -> pa.Table:
    """For every piece of a conversation, the least cost from each state at its end to the end of the conversation."""
    pieces = pieces.sort_by([("block", "descending")])
    goal, goals = np.array(END_COSTS), []
    for costs in pieces.column("costs").to_pylist():
        goals.append(goal)
        goal = (np.array(costs).reshape(4, 4) + goal).min(axis=1)
    return pieces.drop_columns("costs").append_column("goal", pa.array(goals, pa.list_(pa.int64())))


def _least_edits(rows: pa.Table) -> pa.Table:
    """The edits of every turn on the least path, for each state in which its piece may be entered."""
    rows = _sorted_block(rows)
    first, last = _pieces(rows)
    count = rows.num_rows
    goals = np.array([END_COSTS if g is None else g for g in rows.column("goal").to_pylist()])
    tables = _cost_tables(rows, last)
    ahead = (tables + goals[:, None, :]).min(axis=2)
    behind = np.where((np.arange(count) == last)[:, None], goals, np.roll(ahead, -1, axis=0))

    # Nodes are (row, state), then the places behind the last rows, which lead to themselves.
    role, here = rows.column("state").to_numpy(), np.arange(count)[:, None] * 4
    below = np.where(np.arange(count) == last, count, np.arange(count) + 1)[:, None] * 4
    delete, keep, rename = _turn_costs(rows).transpose(1, 0, 2)
    kept = np.maximum(KEPT.T[role], 0)
    edits = [
        ("D", delete + behind, below + np.arange(4)),
        ("I", INSERT + ahead[:, NEXT], here + NEXT),
        ("K", keep + np.take_along_axis(behind, kept, axis=1), below + kept),
        ("R", rename + behind[:, NEXT], below + NEXT),
    ]
    letter, pointer = np.zeros((count, 4), dtype="U1"), np.full((count + 1, 4), count * 4)
    for initial, cost, to in reversed(edits):
        best = cost == ahead
        letter[best], pointer[:-1][best] = initial, np.broadcast_to(to, best.shape)[best]
    pointer = np.where(pointer >= count * 4, count * 4, pointer).reshape(-1)

    doubled = [pointer]
    while (doubled[-1][: count * 4] < count * 4).any():
        doubled.append(doubled[-1][doubled[-1]])
    out = []
    for entered in range(4):
        path = first * 4 + entered
        for jump in reversed(doubled):
            path = np.concatenate([path, jump[path]])
            path = path[path < count * 4]
        # Inserts before a turn cost more to the end than the edit of the turn itself, which comes last.
        path = path[np.lexsort((-ahead.reshape(-1)[path], path // 4))]
        begin = np.searchsorted(path // 4, np.arange(count + 1))
        text = "".join(letter.reshape(-1)[path])
        out.append([text[a:b] for a, b in zip(begin[:-1], begin[1:])])
    columns = [c for c in rows.column_names if c in (*TURN, "block", "repeats", "fault")]
    return pa.Table.from_arrays(
        [*(rows.column(c) for c in columns), pa.array(list(zip(*out)), pa.list_(pa.string()))], [*columns, "edits"]
    )


class _Repair:
    """A conversation as far as its rows have been read."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.state, self.entered, self.block, self.role = START, START, None, None
        self.audit, self.hash, self.pieces = [], hashlib.sha256(), 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.least_turn = self.last_turn = None
        self.edits = ""

    def emit(self, role: str, text: str) -> None:
        self.hash.update(("\n" if self.pieces else "").encode() + f"{role}:{text}".encode())
        self.pieces += 1

    def insert(self) -> None:
        self.state = int(NEXT[self.state])
        self.emit(NEW_ROLE[self.state], "")

    def read_edits(self, row: dict) -> None:
        if row["block"] != self.block:
            self.block, self.entered = row["block"], self.state
        self.edits, repeats = row["edits"][self.entered], row["repeats"]
        self.audit += [self.edits, "D" * repeats]
        self.faults["duplicate" if row["fault"] != "blank" else "blank"] += repeats
        if row["fault"]:
            self.faults[row["fault"]] += 1
        self.cost += DELETE * repeats + self.edits.count("I") * INSERT
        self.cost += {"D": DELETE, "K": 0, "R": RENAME}[self.edits[-1]]
        self.cost += TRUNCATED * (row["fault"] == "truncated" and self.edits[-1] != "D")
        initial = row["role"][:1]
        if self.role is not None:
            self.illegal += self.role + initial not in ("su", "ua", "au")
        self.illegal += repeats
        self.role = initial
        if row["turn"] is not None and row["turn"] != self.last_turn:
            self.least_turn = row["turn"] if self.least_turn is None else self.least_turn
            self.last_turn, self.turns = row["turn"], self.turns + 1

    def read_text(self, role: str, text: str) -> None:
        for edit in self.edits:
            if edit == "I":
                self.insert()
            elif edit == "K":
                self.state = int(KEPT[self.state, ROLES[role[:1]]])
                self.emit(role, text)
            elif edit == "R":
                self.state = int(NEXT[self.state])
                self.emit(NEW_ROLE[self.state], text)
        self.edits = ""

    def result(self) -> tuple:
        closing = END_EDITS[self.state]
        for _ in closing:
            self.insert()
        gaps = self.last_turn - self.least_turn + 1 - self.turns if self.turns else 0
        return (
            self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost + INSERT * len(closing),
            "".join(self.audit) + closing, self.hash.hexdigest(),
        )


RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _replay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits: rows come sorted, each turn's edits before its text."""
    names = ["conv_id", *(part.split()[0] for part in RESULT.split(", "))]
    current = conv_type = None

    def rows_of(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done))
        return pa.RecordBatch.from_arrays([pa.array(columns[0], conv_type), *map(pa.array, columns[1:])], names)

    for batch in batches:
        done, conv_type = [], batch.schema.field("conv_id").type
        for row in batch.to_pylist():
            if current is None or row["conv_id"] != current.conv_id:
                if current is not None:
                    done.append(current.result())
                current = _Repair(row["conv_id"])
            if row["edits"] is not None:
                current.read_edits(row)
            elif row["text"] is not None and current.edits:
                current.read_text(row["role"], row["text"])
        if done:
            yield rows_of(done)
    if current is not None:
        yield rows_of([current.result()])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find faults in conversations and repair them by the cheapest edits.

    Takes ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``; other
    columns are ignored.  Null roles and texts count as one space.  Rows are
    read by turn, nulls first; rows of one turn by role and then by the SHA-256
    of their text.

    A row is *blank* without a character other than white space, else
    *duplicate* when its role and text came before in the conversation, else
    *truncated* when its last such character is not ``.``, ``!`` or ``?``.
    Keeping a row is free, changing its role to user or assistant costs 2,
    deleting it 3 (blank and duplicate rows must go), inserting an empty user
    or assistant turn 2, and a truncated row that stays 1.  Afterwards the
    first letters of the roles read ``(s?(ua)+)?``.

    Returns a row per conversation: ``conv_id``, ``gaps`` (missing turn
    numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours
    that may not follow each other), ``cost``, ``audit`` (initials of the edits
    keep, rename, delete and insert; of equally cheap ones the first in ASCII
    order) and ``repaired_sha256`` (of the repaired ``role:text`` lines).  Rows
    with a null ``conv_id`` form one conversation.  ``conversations`` may list
    more ids; those without turns have zeros, an empty audit and the hash of an
    empty text.  An empty table gives an empty result.

    The search for the edits is spread over blocks of rows.  Only the last
    step, the hash of a repaired conversation, reads it in one pass: it streams
    the rows and keeps none of them.
    """
    space = Workspace(turns, "conversations")
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    texts = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    blank = ~F.col("text").rlike(WORD)
    distinct = space.save(
        texts.groupBy(*TURN, blank.alias("blank"), (~F.col("text").rlike(CLOSED)).alias("open"))
        .agg((F.count("*") - 1).alias("repeats"))
    )
    # A struct keeps null turns in the comparison and puts them first.
    said_first = distinct.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("said"))
    marks = said_first.select("conv_id", "said.turn", "role", "digest", F.lit(True).alias("new"))
    flagged = (
        distinct.withColumn("new", F.lit(False)).unionByName(marks, allowMissingColumns=True)
        .groupBy(*TURN).agg(F.max("new").alias("new"), *(F.max(c).alias(c) for c in ("blank", "open", "repeats")))
    )
    fault = F.when(F.col("blank"), "blank").when(~F.col("new"), "duplicate").when(F.col("open"), "truncated")
    initial = F.substring("role", 1, 1)
    state = F.coalesce(*(F.when(initial == letter, F.lit(number)) for letter, number in ROLES.items()), F.lit(START))
    ordered = space.save(
        flagged.select(*TURN, "repeats", fault.alias("fault"), state.alias("state"))
        .repartitionByRange(*TURN).sortWithinPartitions(*TURN)
        .withColumn("place", F.monotonically_increasing_id())
    )
    conversation = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    rows = ordered.select(
        "*", F.shiftright("place", BLOCK_BITS).alias("block"), conversation.alias("conversation"),
        F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("doomed"),
        F.coalesce(F.col("fault") == "truncated", F.lit(False)).alias("truncated"),
    )

    crossing = rows.groupBy("conversation").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high")
    pieces = (
        rows.drop(*TURN).join(crossing, "conversation", "left_semi").groupBy("block")
        .applyInArrow(_piece_costs, "conversation string, block long, costs array<long>")
    )
    goals = space.save(
        pieces.groupBy("conversation").applyInArrow(_costs_behind, "conversation string, block long, goal array<long>")
    )
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ordered.schema if f.name in (*TURN, "repeats", "fault"))
    edits = (
        rows.join(goals, ["conversation", "block"], "left").groupBy("block")
        .applyInArrow(_least_edits, f"{types}, block long, edits array<string>")
    )

    listed = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    everything = edits.unionByName(texts, allowMissingColumns=True).unionByName(listed.distinct(), allowMissingColumns=True)
    in_order = everything.repartition("conv_id").sortWithinPartitions(*TURN, F.col("edits").isNull())
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return in_order.mapInArrow(_replay, f"conv_id {conv_type}, {RESULT}")

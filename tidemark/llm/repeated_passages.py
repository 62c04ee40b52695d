"""Remove passages that stand earlier in the corpus, by sorting suffixes.

A string of 100 bytes is repeated if the suffix that starts with it has an
earlier one that starts alike.  Sorting all suffixes would move the corpus many
times over, so only *anchors* are sorted: positions whose next 20 bytes have the
least hash in some string of 100 bytes.  Equal strings have their anchors at
equal places, so comparing anchors finds every repeat.

1. Every anchor is known by hashes of its 20 leading bytes and of its
   *surroundings*: the 80 bytes before and the 100 bytes from it on, which hold
   every string of 100 bytes around the anchor.  Where the whole surroundings
   stand earlier, all of them are removed.
2. What remains are anchors whose leading bytes occur in other surroundings:
   places where a repeat begins, ends or is edited.  Their suffixes are
   range-partitioned by the leading bytes (Spark samples the splitters), sorted
   in each partition, and compared byte for byte with those that start alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import Workspace
from tidemark.llm.textblocks import SpanHasher, blocks, utf8

LENGTH = 100
LEAD = 20
BEFORE = LENGTH - LEAD

#: Suffixes compared at a time; those with equal leading bytes stay together.
CHUNK = 20_000


def _slide(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values."""
    span = 1
    while span * 2 <= size:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> np.ndarray:
    """Positions whose leading bytes have the least hash of some string of ``LENGTH`` bytes inside one text."""
    if len(data) < LENGTH:
        return np.zeros(0, dtype=np.int64)
    at = np.arange(len(data) - LEAD + 1)
    leads = hasher(at, at + LEAD)
    least = _slide(leads, BEFORE + 1, np.minimum)
    starts = np.arange(len(least))
    least[offsets[np.searchsorted(offsets, starts, side="right")] < starts + LENGTH] = 0
    edge = np.zeros(BEFORE, dtype=np.uint64)
    return np.flatnonzero((_slide(np.concatenate([edge, least, edge]), BEFORE + 1, np.maximum) == leads) & (leads > 0))


def _anchor_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        data, offsets = utf8(block.column("text"))
        hasher = SpanHasher(data)
        at = anchors(data, offsets, hasher)
        owner = np.searchsorted(offsets, at, side="right") - 1
        around = hasher(np.maximum(at - BEFORE, offsets[owner]), np.minimum(at + LENGTH, offsets[owner + 1]))
        # Surroundings cut short by the start or the end of a text are not equal to whole ones.
        around += (np.minimum(at - offsets[owner], BEFORE) * 1000).astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(hasher(at, at + LEAD).view(np.int64)), pa.array(around.view(np.int64)),
                block.column("id").take(pa.array(owner)), block.column("mark").take(pa.array(owner)),
                pa.array((at - offsets[owner]).astype(np.int32)),
            ],
            ["lead", "around", "id", "mark", "at"],
        )


def _suffix_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of the anchors that are to be compared."""
    for block in blocks(batches):
        data, offsets = utf8(block.column("text"))
        text, places = data.tobytes(), block.column("compared")
        rows = [
            (row, at, text[max(low, low + at - BEFORE) : low + at], text[low + at : min(high, low + at + LENGTH)])
            for row, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
            for at in places[row].as_py() or []
        ]
        if rows:
            row, at, before, after = zip(*rows)
            owner = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([a[:LEAD] for a in after]), pa.array(before), pa.array(after),
                    block.column("id").take(owner), block.column("mark").take(owner), pa.array(at, pa.int32()),
                ],
                ["lead", "before", "after", "id", "mark", "at"],
            )


def _padded(column: pa.Array, width: int, right: bool) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(column)
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), width), dtype=np.uint8)
    places = np.arange(width) - (width - sizes)[:, None] if right else np.broadcast_to(np.arange(width), out.shape)
    inside = (places >= 0) & (places < sizes[:, None])
    out[inside] = data
    return out, sizes


def _repeats(rows: pa.Table) -> pa.RecordBatch:
    """The part of each suffix's surroundings that is covered by strings standing earlier."""
    rows = rows.sort_by([("id", "ascending"), ("mark", "ascending"), ("at", "ascending")]).combine_chunks()
    before, n_before = _padded(rows.column("before").combine_chunks(), BEFORE, right=True)
    after, n_after = _padded(rows.column("after").combine_chunks(), LENGTH, right=False)
    text = np.concatenate([before, after], axis=1)
    width = BEFORE + 1
    starts = np.arange(len(text))[:, None] * text.shape[1] + np.arange(width)
    strings = SpanHasher(text.reshape(-1))(starts, starts + LENGTH) + np.arange(width, dtype=np.uint64)
    shift = np.arange(width)
    valid = (shift >= BEFORE - n_before[:, None]) & (shift + LENGTH <= BEFORE + n_after[:, None])
    row, column = np.nonzero(valid)
    _, first, same = np.unique(strings[valid], return_index=True, return_inverse=True)
    keys = [rows.column(c).to_numpy() for c in ("id", "mark", "at")]
    new = np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)]) if len(text) else np.zeros(0, bool)
    place = np.cumsum(new)
    repeated = place[row[first[same]]] < place[row]
    low, high = np.full(len(text), width), np.full(len(text), -1)
    np.minimum.at(low, row[repeated], column[repeated])
    np.maximum.at(high, row[repeated], column[repeated])
    hit = np.flatnonzero(high >= 0)
    start = keys[2][hit] - BEFORE + low[hit]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[0][hit]), pa.array(keys[1][hit]), pa.array(start), pa.array(start + high[hit] - low[hit] + LENGTH)],
        ["id", "mark", "start", "end"],
    )


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted suffixes, chunk by chunk."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= CHUNK:
            table = pa.Table.from_batches(held)
            leads = table.column("lead").to_numpy()
            cut = int(np.flatnonzero(leads == leads[-1])[0])
            if cut:
                yield _repeats(table.slice(0, cut))
                held = table.slice(cut).to_batches()
    if sum(b.num_rows for b in held):
        yield _repeats(pa.Table.from_batches(held))


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        data, offsets = utf8(block.column("text"))
        whole, partial = block.column("whole"), block.column("partial")
        out = []
        for row, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
            text = data[low:high]
            at = np.array(whole[row].as_py() or [], dtype=np.int64)
            spans = [(s["start"], s["end"]) for s in partial[row].as_py() or []]
            starts = np.concatenate([np.maximum(at - BEFORE, 0), np.array([s for s, _ in spans], dtype=np.int64)])
            ends = np.concatenate([np.minimum(at + LENGTH, len(text)), np.array([e for _, e in spans], dtype=np.int64)])
            change = np.bincount(starts, minlength=len(text) + 1) - np.bincount(ends, minlength=len(text) + 1)
            gone = np.cumsum(change)[:-1] > 0
            runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
            out.append((len(text), int(gone.sum()), runs, text[~gone].tobytes()))
        size, removed, runs, kept = zip(*out)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(size), pa.array(removed), pa.array(runs), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every byte that a string of 100 bytes covers which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same one.  Takes ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (unbroken stretches removed) and ``kept`` (the remaining UTF-8 bytes, in
    which a character may have been cut).

    A null text counts as empty; texts under 100 bytes are kept whole.  Null
    ids come before all others.  Rows that repeat an id and its text count as
    one document and get the same result each; rows of one id with different
    texts are ordered by a hash of the text.
    """
    space = Workspace(docs, "repeated-passages")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text).alias("mark"), text.alias("text")
    )
    marks = texts.select("id", "mark", "text").mapInArrow(_anchor_rows, "lead long, around long, id long, mark long, at int")
    alike, equal = Window.partitionBy("lead"), Window.partitionBy("lead", "around")
    place = F.struct("id", "mark", "at")
    judged = (
        marks.withColumn("low", F.min("around").over(alike)).withColumn("high", F.max("around").over(alike))
        .withColumn("again", place > F.min(place).over(equal)).where("again or low <> high")
    )
    anchored = space.save(
        judged.groupBy("id", "mark").agg(
            F.collect_set(F.when(F.col("again"), F.col("at"))).alias("whole"),
            F.collect_set(F.when(~F.col("again"), F.col("at"))).alias("compared"),
        )
    )
    placed = texts.join(anchored, ["id", "mark"], "left")
    suffixes = placed.where("size(compared) > 0").select("id", "mark", "text", "compared").mapInArrow(
        _suffix_rows, "lead binary, before binary, after binary, id long, mark long, at int"
    )
    partial = (
        suffixes.repartitionByRange("lead").sortWithinPartitions("lead")
        .mapInArrow(_compare, "id long, mark long, start long, end long")
        .groupBy("id", "mark").agg(F.collect_set(F.struct("start", "end")).alias("partial"))
    )
    return placed.join(partial, ["id", "mark"], "left").select("doc_id", "text", "whole", "partial").mapInArrow(
        _remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def document_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document without the passages that stand earlier in the corpus."""
    kept = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Find benchmark items in documents, also with small edits.

Items and documents become sequences of word hashes.  A random walk over the
words from a given start (the CGK embedding) writes one word per step and
moves on by a coin toss that depends on the step and the word; after an edit
two walks soon run in step again, so few edits leave most steps equal.  Sampled
steps make a key; texts that share a key are candidates, and the edit distance
of their words decides.

Documents start a walk at every second word and items at every word, so some
start of a leaked item always lies on a start of the document.  Every key has
coins and sampled steps of its own, so that walks parted by an edit under one
key may stay together under another.

Texts too short for a walk are found as they stand, by the hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textblocks import LETTERS_AND_DIGITS, blocks, mix, shingle_hashes, span_hashes, utf8, word_bounds

STRIDE = 2
KEYS = 12
REACH = 12
SAMPLED = 7
DISTINCT = 5

#: Items of more words are compared passage by passage, and their edits added up.
PASSAGE_WORDS = 128

#: Marks the key of a passage too short for walks: the hash of all its words.
WHOLE = -1

#: Bits of the filter that tells which keys items have; its size does not depend on the benchmark.
FILTER_BITS = 1 << 24

_RANDOM = np.random.default_rng(9)
_COINS = _RANDOM.integers(0, 1 << 63, (KEYS, REACH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEPS = [np.sort(_RANDOM.choice(REACH, SAMPLED, replace=False)) for _ in range(KEYS)]


def word_walks(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the walks from each start, a row per key, and which of them are fit to search with.

    ``words`` holds a zero after each text, where walks stop.  A key is fit if
    its steps fell on at least ``DISTINCT`` places inside the text; walks that
    linger on a few common words would match anywhere.
    """
    keys = np.zeros((KEYS, len(starts)), dtype=np.uint64)
    inside = np.ones(keys.shape, dtype=bool)
    places = np.zeros(keys.shape, dtype=np.int8)
    for key, (coins, steps) in enumerate(zip(_COINS, _STEPS)):
        at, last = starts.copy(), np.full(len(starts), -1)
        for step, coin in enumerate(coins[: steps[-1] + 1]):
            word = words[at]
            if step in steps:
                keys[key] = keys[key] * np.uint64(0x9E3779B97F4A7C15) + word
                inside[key] &= word != 0
                places[key] += last != at
                last = at.copy()
            at += ((word * coin) >> np.uint64(63)).astype(np.int64)
    return mix(keys + np.arange(1, KEYS + 1, dtype=np.uint64)[:, None]), inside & (places >= DISTINCT)


def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(FILTER_BITS - 1)
    return (keys & mask).astype(np.int64), ((keys >> np.uint64(30)) & mask).astype(np.int64)


def best_match(item: str, window: str) -> tuple[int, int]:
    """Fewest edits between ``item`` and any piece of ``window``, and where that piece begins."""
    edits, end = _best_end(item, window, 0)
    return edits, end - _best_end(item[::-1], window[:end][::-1], 1)[1]


def _best_end(item: str, window: str, skipped: int) -> tuple[int, int]:
    """Fewest edits and the first end that has them; ``skipped`` is what leaving out a character before the piece costs.

    A column of the table of edit distances is two numbers, whose bits tell
    where it rises and falls (Myers' bit vectors).
    """
    places: dict[str, int] = {}
    for i, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << len(item) >> 1
    up, down, edits = every, 0, len(item)
    best = edits, 0
    for end, letter in enumerate(window, 1):
        same = places.get(letter, 0)
        level = ((same & up) + up ^ up) | same
        rises, falls = down | every & ~(level | up), up & level
        edits += bool(rises & last) - bool(falls & last)
        rises, falls, same = rises << 1 | skipped, falls << 1, same | down
        up, down = every & (falls | ~(same | rises)), every & rises & same
        if edits < best[0]:
            best = edits, end
    return best


#: What is known of a passage found in a document: whose it is, its size, and the size of the whole item.
PASSAGE = ["doc_id", "item_id", "passage", "chars", "item_chars", "n_words"]


def _verified(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            columns = (batch.column(c).to_pylist() for c in ("item_words", "item_chars", "window", "origin", "word"))
            for row, (item, item_chars, window, origin, word) in enumerate(zip(*columns)):
                edits, start = best_match(item, window)
                # Of a longer item, a passage with more edits may be made up for by the others.
                if edits * 100 <= item_chars * (100 - percent) and edits < len(item):
                    rows.append(row)
                    found.append((word - window[start:origin].count(" ") + window[origin:start].count(" "), edits))
            first, edits = np.array(found, dtype=np.int64).reshape(-1, 2).T
            kept = [batch.column(c).take(pa.array(rows, pa.int64())) for c in PASSAGE]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(first), pa.array(edits)], [*PASSAGE, "first_word", "edits"])

    return run


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = utf8(pc.utf8_lower(column))
    return data, *word_bounds(data, offsets, LETTERS_AND_DIGITS)


def _item_keys(least_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, starts, ends, offsets = _words(block.column("text"))
            hashes = span_hashes(data, starts, ends)
            rows: list[tuple] = []
            for item, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
                if high - low < least_words:
                    continue
                cuts = np.linspace(low, high, -(-(high - low) // PASSAGE_WORDS) + 1).astype(int)
                texts = [
                    b" ".join(data[s:e].tobytes() for s, e in zip(starts[a:b], ends[a:b])).decode(errors="replace")
                    for a, b in zip(cuts[:-1], cuts[1:])
                ]
                for part, (a, b, text) in enumerate(zip(cuts[:-1], cuts[1:], texts)):
                    keys, inside = word_walks(np.append(hashes[a:b], np.uint64(0)), np.arange(b - a))
                    _, shifts = np.nonzero(inside)
                    leads = np.cumsum([0, *(len(word) + 1 for word in text.split(" "))])[shifts]
                    keys = keys[inside]
                    # Documents do not start a walk at every word, so one start of an item is not enough.
                    if len(np.unique(shifts % STRIDE)) < STRIDE:
                        whole, _ = shingle_hashes(hashes[a:b], np.array([0, b - a]), b - a)
                        keys, shifts, leads = np.append(keys, whole), np.append(shifts, WHOLE), np.append(leads, b - a)
                    slots, same = _slots(keys), (item, part, text, sum(map(len, texts)), int(high - low))
                    rows += [
                        (*same, *own) for own in
                        zip(shifts.tolist(), leads.tolist(), keys.view(np.int64).tolist(), slots[0].tolist(), slots[1].tolist())
                    ]
            if rows:
                item, *rest = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [block.column("item_id").take(pa.array(item)), *map(pa.array, rest)],
                    ["item_id", "passage", "item_words", "item_chars", "n_words", "shift", "lead", "key", "slot_1", "slot_2"],
                )

    return run


def _may_be_known(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    first, second = _slots(keys)
    return ((known[first >> 3] >> (first & 7)) & (known[second >> 3] >> (second & 7)) & 1).astype(bool)


def _document_runs(known: np.ndarray, lengths: list[int]):
    """Runs of as many words as short passages have, where they may be such a passage."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, starts, ends, offsets = _words(block.column("text"))
            hashes, found = span_hashes(data, starts, ends), []
            for length in lengths:
                keys, run_offsets = shingle_hashes(hashes, offsets, length)
                for at in np.flatnonzero(_may_be_known(known, keys)):
                    row = int(np.searchsorted(run_offsets, at, side="right")) - 1
                    word = int(at - run_offsets[row])
                    spans = range(offsets[row] + word, min(offsets[row] + word + length, offsets[row + 1]))
                    text = b" ".join(data[starts[i] : ends[i]].tobytes() for i in spans)
                    found.append((row, int(keys[at].view(np.int64)), word, text.decode(errors="replace")))
            row, *rest = zip(*found) if found else ((), (), (), ())
            types = (pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(row, pa.int64())), *(pa.array(c, t) for c, t in zip(rest, types))],
                ["doc_id", "key", "first_word", "run"],
            )

    return run


def _document_keys(known: np.ndarray, reach: int):
    """Starts that may share a key with an item, with ``reach`` characters on either side."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, starts, ends, offsets = _words(block.column("text"))
            counts = np.diff(offsets)
            owner = np.repeat(np.arange(len(counts)), counts)
            words = np.zeros(len(starts) + len(counts), dtype=np.uint64)
            words[np.arange(len(starts)) + owner] = span_hashes(data, starts, ends)
            from_words = np.flatnonzero((np.arange(len(starts)) - offsets[owner]) % STRIDE == 0)
            keys, _ = word_walks(words, from_words + owner[from_words])
            hit = _may_be_known(known, keys)
            windows = np.flatnonzero(hit.any(axis=0))
            at = from_words[windows]
            letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            place = np.concatenate([[0], np.cumsum(letters[ends] - letters[starts] + 1)])
            lows = np.maximum(offsets[owner[at]], np.searchsorted(place, place[at] - reach, side="right") - 1)
            highs = np.minimum(offsets[owner[at] + 1], np.searchsorted(place, place[at] + reach))
            contexts = [
                b" ".join([data[s:e].tobytes() for s, e in zip(starts[low:high], ends[low:high])])
                for low, high in zip(lows, highs)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").take(pa.array(owner[at])),
                    pa.array([keys[hit[:, w], w].view(np.int64) for w in windows], pa.list_(pa.int64())),
                    pa.array(at - offsets[owner[at]]),
                    pa.array(place[at] - place[lows]),
                    pa.array([c.decode(errors="replace") for c in contexts], pa.string()),
                ],
                ["doc_id", "keys", "word", "before", "context"],
            )

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80, least_words: int = 3) -> DataFrame:
    """Where documents hold a benchmark item with at most ``100 - percent`` edits per 100 characters of the item.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text`` of the
    benchmark.  Texts are compared as lower-cased words of letters and digits.
    Returns one row per document and item: ``doc_id``, ``item_id``,
    ``first_word`` (where the best match starts, words from 0), ``n_words``
    and ``edits``.

    An item needs about eight words to have a key; shorter ones are found only
    without edits, and those of fewer than ``least_words`` words, which any text
    might hold, not at all.  An item of more than 128 words is compared in
    passages; their edits are added up, and one that is not found counts as
    left out whole.  Null and empty texts match nothing.  Repeated rows count as one;
    null ids are kept as an id of their own.  Either table may be empty.
    """
    item_type, doc_type = (df.schema[c].dataType.simpleString() for df, c in ((benchmark, "item_id"), (docs, "doc_id")))
    items = benchmark.select("item_id", "text").mapInArrow(
        _item_keys(least_words),
        f"item_id {item_type}, passage long, item_words string, item_chars long, n_words long, "
        "shift long, lead long, key long, slot_1 long, slot_2 long",
    )
    slots = items.select(F.explode(F.array(F.col("slot_1") + 1, F.col("slot_2") + 1)).alias("slot"))
    known = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    bitmaps = slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    for row in bitmaps.collect():
        start = (row["bucket"] - 1) * len(row["bits"])
        part = np.frombuffer(bytes(row["bits"]), dtype=np.uint8)[: len(known) - start]
        known[start : start + len(part)] |= part
    longest = items.agg(F.max(F.length("item_words"))).first()[0] or 0
    starts = docs.select("doc_id", "text").mapInArrow(
        _document_keys(known, longest * (200 - percent) // 100 + 1),
        f"doc_id {doc_type}, keys array<long>, word long, before long, context string",
    )
    starts = starts.select("doc_id", "word", "before", "context", F.explode("keys").alias("key"))
    # All that the item can cover if the shared start is part of the match, with every allowed edit on either side.
    size = F.length("item_words")
    allowed = F.floor(size * (100 - percent) / 100)
    begin = F.greatest(F.col("before") - F.col("lead") - allowed, F.lit(0))
    window = F.substring("context", (begin + 1).cast("int"), (F.col("before") - begin + size - F.col("lead") + allowed).cast("int"))
    candidates = (
        starts.join(items.where(F.col("shift") != WHOLE).drop("slot_1", "slot_2"), "key")
        .groupBy("doc_id", "item_id", "passage", (F.col("word") - F.col("shift")).alias("diagonal"), "item_chars", "n_words")
        .agg(
            F.min(F.struct("word", (F.col("before") - begin).alias("origin"), window.alias("window"))).alias("place"),
            F.min("item_words").alias("item_words"),
        )
        .select(*(F.length("item_words").cast("long").alias(c) if c == "chars" else c for c in PASSAGE), "item_words", "place.*")
    )
    schema = f"doc_id {doc_type}, item_id {item_type}, passage long, chars long, item_chars long, n_words long, first_word long, edits long"
    found = candidates.mapInArrow(_verified(percent), schema)

    whole = items.where(F.col("shift") == WHOLE)
    lengths = sorted(r["lead"] for r in whole.select("lead").distinct().collect())
    if lengths:
        runs = docs.select("doc_id", "text").mapInArrow(
            _document_runs(known, lengths), f"doc_id {doc_type}, key long, first_word long, run string"
        )
        exact = runs.join(whole, "key").where("run = item_words").withColumn("chars", F.length("run").cast("long"))
        found = found.union(exact.select(*PASSAGE, "first_word", F.lit(0).cast("long").alias("edits")))

    passages = found.groupBy("doc_id", "item_id", "passage", "chars", "item_chars", "n_words").agg(
        F.min(F.struct("edits", "first_word")).alias("best")
    )
    edits = F.col("item_chars") - F.sum(F.col("chars") - F.col("best.edits"))
    return (
        passages.groupBy("doc_id", "item_id", "item_chars", "n_words")
        .agg(F.min_by("best.first_word", "passage").alias("first_word"), edits.alias("edits"))
        .where(F.col("edits") * 100 <= F.col("item_chars") * (100 - percent))
        .groupBy("doc_id", "item_id").agg(F.min(F.struct("edits", "first_word", "n_words")).alias("best"))
        .select("doc_id", "item_id", "best.first_word", "best.n_words", "best.edits")
    )


def document_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return benchmark_leaks(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")
    )

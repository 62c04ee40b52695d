"""Exact duplicates, found through a minimal perfect hash of the texts seen before.

Texts are equal when their SHA-256 digests are.  The distinct digests of
earlier deliveries form the index: it is cut into parts of a bounded size, and
each part numbers its digests without gaps by a minimal perfect hash (a few
levels of bit arrays).  The slot of that number holds the whole digest, the
locator of the document that stays, and how many documents have the text.

A perfect hash gives strangers a slot too, so a looked-up digest is compared
with all bytes in the slot: a match joins the slot's group, anything else forms
groups of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import Workspace
from tidemark.llm.textblocks import mix

#: Digests of one part of the index, about 4 MB.
PART_DIGESTS = 1 << 16

#: Bits of a level for every digest that it has to place.
LEVEL_BITS = 2

#: Texts that hold at least this share of all rows are joined by broadcast: there are no more than 1,000 of them.
COMMON_SHARE = 1000


def _digest_words(column: pa.ChunkedArray) -> np.ndarray:
    fixed = column.combine_chunks().cast(pa.binary(32))
    data = np.frombuffer(fixed.buffers()[1], dtype=np.uint64) if len(fixed) else np.zeros(0, dtype=np.uint64)
    return data[4 * fixed.offset : 4 * (fixed.offset + len(fixed))].reshape(-1, 4)


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    total = mix(np.full(len(words), level + 1, dtype=np.uint64))
    for j in range(words.shape[1]):
        total = mix(total + words[:, j])
    return (total % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> list[np.ndarray]:
    """Levels of bits that number distinct digests (rows of four words) without gaps.

    A digest that is alone on its place of a level sets that bit; the others
    go on to the next level.  A digest's number is the count of set bits before its own.
    """
    levels, left = [], words
    while len(left):
        size = LEVEL_BITS * len(left) + 1
        at = _places(left, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        left = left[~alone[at]]
    return levels


def slots(levels: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """The number of each digest; a stranger gets any number, or -1."""
    out, left, before = np.full(len(words), -1, dtype=np.int64), np.arange(len(words)), 0
    for level, bits in enumerate(levels):
        at = _places(words[left], level, len(bits))
        found = bits[at]
        out[left[found]] = before + np.cumsum(bits)[at[found]] - 1
        before += int(bits.sum())
        left = left[~found]
    return out


def _build_part(groups: pa.Table) -> pa.Table:
    words = _digest_words(groups.column("digest"))
    levels = perfect_hash(words)
    order = pa.array(np.argsort(slots(levels, words)))
    one = np.array([0, len(order)], dtype=np.int32)

    def whole(name: str) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(one), groups.column(name).combine_chunks().take(order))

    return pa.Table.from_arrays(
        [
            groups.column("part").slice(0, 1).combine_chunks(),
            pa.array([[len(bits) for bits in levels]], pa.list_(pa.int64())),
            pa.array([np.packbits(np.concatenate(levels)).tobytes()], pa.binary()),
            *(whole(name) for name in ("digest", "locator", "size")),
        ],
        ["part", "levels", "bits", "digest", "locator", "size"],
    )


def _look_up(index: pa.Table, arrived: pa.Table) -> pa.Table:
    """All groups of a part: its slots with the arrived copies added, then the groups of strangers."""
    digests, locators = arrived.column("digest").combine_chunks(), arrived.column("locator").combine_chunks()
    sizes = arrived.column("size").to_numpy()
    names = ["digest", "earlier", "later", "size"]
    if not index.num_rows:
        return pa.Table.from_arrays([digests, pa.nulls(len(digests), locators.type), locators, pa.array(sizes)], names)
    lengths = index.column("levels")[0].as_py()
    bits = np.unpackbits(np.frombuffer(index.column("bits")[0].as_py(), dtype=np.uint8), count=sum(lengths)).astype(bool)
    held = {name: index.column(name).combine_chunks().flatten() for name in ("digest", "locator", "size")}

    words, known = _digest_words(arrived.column("digest")), _digest_words(pa.chunked_array([held["digest"]]))
    slot = slots(np.split(bits, np.cumsum(lengths)[:-1]), words)
    member = (slot >= 0) & (known[slot] == words).all(axis=1)
    copies = np.full(len(known), -1, dtype=np.int64)
    copies[slot[member]] = np.flatnonzero(member)
    total = held["size"].to_numpy() + np.where(copies >= 0, np.append(sizes, 0)[copies], 0)
    strangers = pa.array(np.flatnonzero(~member))
    return pa.concat_tables([
        pa.Table.from_arrays(
            [held["digest"], held["locator"], locators.take(pa.array(copies, mask=copies < 0)), pa.array(total)], names
        ),
        pa.Table.from_arrays(
            [
                digests.take(strangers), pa.nulls(len(strangers), locators.type), locators.take(strangers),
                pa.array(sizes[~member]),
            ],
            names,
        ),
    ])


def _groups(digests: DataFrame, parts: int) -> DataFrame:
    """One row per distinct digest: the locator of its last document and its number of documents."""
    part = F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("int")
    return (
        digests.groupBy("digest").agg(F.max("locator").alias("locator"), F.count("*").alias("size"))
        .withColumn("part", part)
    )


def exact_duplicates(docs: DataFrame, earlier: Column) -> DataFrame:
    """Group documents with identical texts; of each group the one with the greatest id stays.

    Takes ``doc_id`` and ``text``; other columns are ignored.  ``earlier`` says
    which rows belong to earlier deliveries: their texts form the index, the
    other rows are looked up in it.  The result is the same for any division.

    Returns a row per input row: ``doc_id``, ``keep_id`` (id of the document
    that stays), ``group_size``, ``kept`` and ``text_sha256``.  A null text
    counts as empty.  Of rows that repeat both id and text exactly one stays.
    Rows with a null id stay only when no row of their text has an id.  An
    empty table gives an empty result.
    """
    space = Workspace(docs, "exact-duplicates")
    digests = space.save(
        docs.select(
            F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("locator"),
            F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
            F.coalesce(earlier, F.lit(False)).alias("earlier"),
        )
    )
    rows = digests.count()
    parts = rows // PART_DIGESTS + 1
    locator = digests.schema["locator"].dataType.simpleString()
    index = space.save(
        _groups(digests.where("earlier"), parts).groupBy("part").applyInArrow(
            _build_part,
            f"part int, levels array<long>, bits binary, digest array<binary>, locator array<{locator}>, size array<long>",
        )
    )
    found = index.groupBy("part").cogroup(_groups(digests.where("not earlier"), parts).groupBy("part")).applyInArrow(
        _look_up, f"digest binary, earlier {locator}, later {locator}, size long"
    )
    repeated = space.save(
        found.where("size > 1").select("digest", F.greatest("earlier", "later").alias("keep"), F.col("size").alias("group_size"))
    )

    common = F.broadcast(repeated.where(F.col("group_size") * COMMON_SHARE >= rows))
    others = repeated.where(F.col("group_size") * COMMON_SHARE < rows)
    slim = digests.select("locator", "digest")
    judged = slim.join(common, "digest").unionByName(
        slim.join(common, "digest", "left_anti").join(others, "digest", "left")
    )
    return judged.select(
        "locator.doc_id",
        F.coalesce("keep", "locator")["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep", "locator")["row"] == F.col("locator.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Exact duplicates among all documents; the lower half of the ids is taken as delivered earlier."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    middle = docs.agg((F.min("doc_id") + F.max("doc_id")) / 2).first()[0]
    return exact_duplicates(docs, F.col("doc_id") <= F.lit(middle))

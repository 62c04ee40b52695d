"""MinHash fingerprints of documents.

A document is the set of its runs of five lower-cased words.  64 universal hash
functions, ``a * x + b`` modulo 2^64, are applied to all of them at once in
NumPy; the top 16 bits of each function's least value make the fingerprint.
The share of equal values in two fingerprints estimates the Jaccard similarity
of the sets.  Four values make a band; documents that share a band are compared
in Spark and their similarity is verified on the full sets: first each with the
earliest document of its bands, then with the others that might come before
the earliest one found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from tidemark.llm.tables import Workspace
from tidemark.llm.textblocks import blocks, shingle_sets

SHINGLE_WORDS = 5
FUNCTIONS = 64
BAND = 4

#: Into so many slices the texts are dealt that resemble one text.
SLICES = 64

#: Size of the blocks in which the texts that share bands with one text are compared with each other.
BLOCK_CHARS = 4_000_000

_RANDOM = np.random.default_rng(4)
_FACTORS = _RANDOM.integers(0, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 1 << 63, FUNCTIONS, dtype=np.uint64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The least value of each hash function over each set, as 16 bits; all ones for an empty set."""
    out = np.full((len(sets), FUNCTIONS), 0xFFFF, dtype="<u2")
    filled = np.array([len(s) > 0 for s in sets], dtype=bool)
    if filled.any():
        values = np.concatenate(sets)
        starts = np.concatenate([[0], np.cumsum([len(s) for s in sets if len(s)])[:-1]])
        for i, (factor, term) in enumerate(zip(_FACTORS, _TERMS)):
            out[filled, i] = np.minimum.reduceat(values * factor + term, starts) >> np.uint64(48)
    return out


def _sets(text: pa.Array) -> list[np.ndarray]:
    batch = pa.RecordBatch.from_arrays([text], ["text"])
    return [s for block in blocks([batch]) for s in shingle_sets(block.column("text"), SHINGLE_WORDS)]


@F.arrow_udf(BinaryType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The 128-byte fingerprint of a text; null counts as empty."""
    batch = pa.RecordBatch.from_arrays([text], ["text"])
    rows = [r.tobytes() for b in blocks([batch]) for r in signatures(shingle_sets(b.column("text"), SHINGLE_WORDS))]
    return pa.array(rows, pa.binary())


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal values of two fingerprints, row by row."""
    return (a == b).mean(axis=1)


def _edited_prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint the edited texts and compare them, and the next document's, with the fingerprint of the text."""
    for block in blocks(batches, "edited"):
        own, following = (
            np.frombuffer(b"".join(block.column(c).to_pylist()), dtype="<u2").reshape(-1, FUNCTIONS) for c in ("print", "next_print")
        )
        edited = signatures(shingle_sets(block.column("edited"), SHINGLE_WORDS))
        kept = ["doc_id", "n_chars", "sha256", "edited_sha256", "print"]
        yield pa.RecordBatch.from_arrays(
            [
                *(block.column(c) for c in kept), pa.array([r.tobytes() for r in edited], pa.binary()),
                pa.array(likeness(own, edited)), pa.array(likeness(own, following)),
            ],
            [*kept, "edited_print", "near_edited", "near_next"],
        )


@F.arrow_udf(DoubleType())
def set_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Jaccard similarity of the full sets of two texts; 0 if both are empty."""
    pairs = [(x, y, len(np.intersect1d(x, y, assume_unique=True))) for x, y in zip(_sets(a), _sets(b))]
    return pa.array([common / max(1, len(x) + len(y) - common) for x, y, common in pairs], pa.float64())


def _digest(text: str) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _earliest_in_block(percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets = _sets(table.column("text").combine_chunks())
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        values, flat = np.unique(np.concatenate(sets), return_inverse=True)
        ids, before, searched = (table.column(c).to_numpy() for c in ("id", "before", "searched"))
        marked, found = np.zeros(len(values), dtype=np.int64), []
        for row in np.flatnonzero(searched):
            own = flat[starts[row] : starts[row] + sizes[row]]
            marked[own] = 1
            common = np.add.reduceat(marked[flat], starts)
            marked[own] = 0
            similarity = common / (sizes + sizes[row] - common)
            others = np.flatnonzero((similarity * 100 >= percent) & ~searched & (ids < before[row]))
            if len(others):
                first = others[ids[others].argmin()]
                found.append((ids[first], ids[row], similarity[first]))
        a, b, similarity = zip(*found) if found else ((), (), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "similarity": pa.array(similarity, pa.float64())})

    return run


def _earlier_pairs(pairs: DataFrame, near: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """For texts b the earliest similar text that shares a band with them and comes before all they are linked to in ``near``.

    Texts that share a band also share its first text, so the texts paired with
    one first text are compared with each other.  They are dealt out to blocks
    and every block is compared with every other, so that no task holds a whole
    group.
    """
    linked = near.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("linked"))
    members = pairs.select(F.col("a").alias("first"), F.col("b").alias("id")).join(linked, "id", "left")
    members = members.withColumn("before", F.coalesce("linked", "id")).drop("linked")
    groups = members.groupBy("first").agg(F.min("id").alias("low"), F.max("before").alias("high")).where("low < high")
    members = members.join(groups, "first").join(texts.select(F.col("doc_id").alias("id"), F.length("text").alias("size")), "id")
    sizes = members.groupBy("first").agg(F.ceil(F.sum("size") / BLOCK_CHARS).cast("int").alias("blocks"))
    placed = members.join(sizes, "first").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    searched = placed.where("before > low").select(
        "first", "id", "before", F.lit(True).alias("searched"), F.col("own").alias("row"), every.alias("column")
    )
    against = placed.where("id < high").select(
        "first", "id", "before", F.lit(False).alias("searched"), every.alias("row"), F.col("own").alias("column")
    )
    return (
        searched.union(against).join(texts.select(F.col("doc_id").alias("id"), "text"), "id")
        .groupBy("first", "row", "column").applyInArrow(_earliest_in_block(percent), "a long, b long, similarity double")
    )


def similar_pairs(docs: DataFrame, percent: int = 80, prints: DataFrame | None = None) -> DataFrame:
    """Documents and earlier documents similar to them, the earliest included: (a, b, similarity), a < b.

    Needs ``doc_id`` and ``text``.  Pairs are compared on their full sets and
    returned from a similarity of ``percent`` on.  Only the first copy of a
    text is compared with other texts; its copies are paired with it.  Texts
    without words, null ids and repeated ids pair with nothing of their own.
    ``prints`` may give ready fingerprints (``doc_id``, hexadecimal
    ``fingerprint`` and ``sha256`` of the text).
    """
    space = Workspace(docs, "similar")
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    if prints is None:
        prints = space.save(texts.select("doc_id", F.lower(F.hex(fingerprint("text"))).alias("fingerprint"), _digest("text").alias("sha256")))
    signed = prints.where("doc_id is not null").where(F.col("fingerprint") != "ff" * 2 * FUNCTIONS)
    firsts = space.save(signed.groupBy("sha256").agg(F.min("doc_id").alias("a"), F.min("fingerprint").alias("fingerprint")))
    copies = signed.join(firsts.select("sha256", "a"), "sha256").where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()

    starts = F.sequence(F.lit(1), F.lit(4 * FUNCTIONS), F.lit(4 * BAND))
    parts = F.transform(starts, lambda start: F.xxhash64(start, F.substring("fingerprint", start, F.lit(4 * BAND))))
    bands = firsts.select(F.col("a").alias("b"), F.explode(parts).alias("band"))
    first = bands.groupBy("band").agg(F.min("b").alias("a"))
    slices = F.pmod(F.xxhash64("b"), F.lit(SLICES)).alias("slice")
    pairs = space.save(bands.join(first, "band").where("a < b").select("a", "b", slices).distinct())

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    kept = space.save(texts.join(wanted, "doc_id", "left_semi"))
    # The text that many others resemble goes to several tasks, each with a slice of them.
    left = pairs.select("a", "slice").distinct().join(kept.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    right = pairs.join(kept.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    compared = right.join(left, ["a", "slice"]).select("a", "b", set_similarity("text_a", "text_b").alias("similarity"))
    near = space.save(
        compared.where(F.col("similarity") * 100 >= percent).groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
    )
    earlier = _earlier_pairs(pairs.select("a", "b"), near, kept.dropDuplicates(["doc_id"]), percent)
    more = earlier.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
    return near.union(more).union(copies.withColumn("similarity", F.lit(1.0)))


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: its value in the document with the next smaller ``doc_id``, the greatest after the smallest.

    Documents are cut into ranges of ids.  The greatest document of each range
    is also sent to the range after it, so that every range finds all of its
    neighbours by itself.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = docs.select(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0] or []
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<long>")
    number = F.size(F.filter(bounds, lambda b: b < F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))))
    numbered = docs.withColumn("_range", number)
    ends = [tuple(r) for r in numbered.groupBy("_range").agg(F.max("doc_id")).orderBy("_range").collect()]
    after = {last: ends[(i + 1) % len(ends)][0] for i, (_, last) in enumerate(ends) if last is not None}
    target = F.create_map(*[F.lit(x) for pair in after.items() for x in pair]) if after else F.lit(None)
    guests = numbered.where(F.col("doc_id").isin(list(after))).withColumn("_range", target[F.col("doc_id")] if after else F.lit(0))
    order = Window.partitionBy("_range").orderBy(F.col("_guest").desc(), F.col("doc_id").asc_nulls_first())
    rows = numbered.withColumn("_guest", F.lit(False)).union(guests.withColumn("_guest", F.lit(True)))
    found = rows.withColumns({f"next_{c}": F.lag(c).over(order) for c in columns})
    return found.where("not _guest").drop("_range", "_guest")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, and how alike they are.

    Needs ``doc_id`` and ``text``; other columns are ignored.  The edited text
    has its last third replaced by the start of the next document (see
    :func:`with_next_document`).  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` (hexadecimal),
    ``near_edited`` and ``near_next`` (likeness to the edited text's and to the
    next document's fingerprint), and ``sha256`` of the text.

    A null text counts as empty; empty texts have equal fingerprints.  A single
    document is its own next one.  Rows that repeat an id follow each other in
    any order; null ids come first.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_document(texts.withColumn("print", fingerprint("text")), ["text", "print"])
    size = F.length("text")
    cut = F.floor(size / 3).cast("int")
    following = F.coalesce("next_text", "text")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring(following, F.lit(1), cut))
    changed = pairs.select(
        "doc_id", size.cast("long").alias("n_chars"), _digest("text").alias("sha256"), F.sha2(edited, 256).alias("edited_sha256"),
        "print", F.coalesce("next_print", "print").alias("next_print"), edited.alias("edited"),
    )
    printed = changed.mapInArrow(
        _edited_prints,
        "doc_id long, n_chars long, sha256 string, edited_sha256 string, print binary, edited_print binary, "
        "near_edited double, near_next double",
    )
    return printed.select(
        "doc_id", "n_chars", "edited_sha256", F.lower(F.hex("print")).alias("fingerprint"),
        F.lower(F.hex("edited_print")).alias("edited_fingerprint"), "near_edited", "near_next", "sha256",
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, each with the earliest document that is verified to be similar (null if none)."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    space = Workspace(docs, "fingerprints")
    found = space.save(edited_fingerprints(docs))
    pairs = similar_pairs(docs, prints=found)
    same = F.min(F.when(F.col("similarity") == 1, F.col("a")))
    nearest = space.save(pairs.groupBy("b").agg(F.min("a").alias("a"), same.alias("same")))
    # Whatever resembles a document resembles the documents of the same set.
    of_same = nearest.select(F.col("b").alias("same"), F.col("a").alias("earlier"))
    similar = nearest.join(of_same, "same", "left").select(F.col("b").alias("doc_id"), F.least("a", "earlier").alias("similar_to"))
    return found.join(similar, "doc_id", "left")

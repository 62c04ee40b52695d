"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its runs of a few lower-cased words.  Each run's
64-bit hash falls into one of 128 buckets; a bucket keeps its least hash as a
16-bit register: the count of leading zeros and the ten bits after the first
one.  Buckets that a short document leaves empty borrow the register of the
first filled bucket in an order that is the same for all documents.

Four registers make a band.  Documents that share a band are candidates: two
documents of similarity 0.8 miss each other in all 32 bands once in 20 million
times.  The share of equal registers, corrected for registers that agree by
chance, estimates the similarity of a candidate pair; what comes near the
threshold is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemark.llm.components import connected_components
from tidemark.llm.tables import Workspace
from tidemark.llm.textblocks import blocks, mix, shingle_sets

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND_REGISTERS = 4
EMPTY = np.uint16(0xFFFF)

#: Columns that tell sets apart: their size and two sums of hashes.
WHOLE_SET = ["n_shingles", "sum_1", "sum_2"]

#: How far below the threshold an estimate may lie and still be confirmed: seven standard errors.
ESTIMATE_MARGIN = 0.25

#: Size of the blocks in which the classes of one hub are compared.
BLOCK_SHINGLES = 1_000_000

#: The order in which each empty bucket looks for a filled one.
BORROW_ORDER = np.array([np.random.default_rng(i).permutation(BUCKETS) for i in range(BUCKETS)])


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The 16-bit HyperMinHash registers of sorted sets of 64-bit hashes, one row per set."""
    out = np.full((len(sets), BUCKETS), EMPTY, dtype=np.uint16)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    if not sizes.sum():
        return out
    hashes, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    cell = row * BUCKETS + (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    least = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    value = (hashes[least] << np.uint64(BUCKET_BITS)) >> np.uint64(11)
    length = np.frexp(value.astype(np.float64))[1]
    left, right = np.maximum(MANTISSA_BITS + 1 - length, 0), np.maximum(length - MANTISSA_BITS - 1, 0)
    mantissa = ((value << left.astype(np.uint64)) >> right.astype(np.uint64)) & np.uint64((1 << MANTISSA_BITS) - 1)
    out.reshape(-1)[cell[least]] = ((53 - length) << MANTISSA_BITS) | mantissa.astype(np.int64)

    filled = out != EMPTY
    rows, gaps = np.nonzero(~filled & (sizes > 0)[:, None])
    for step in range(BUCKETS):
        if not len(rows):
            break
        source = BORROW_ORDER[gaps, step]
        found = filled[rows, source]
        out[rows[found], gaps[found]] = out[rows[found], source[found]]
        rows, gaps = rows[~found], gaps[~found]
    return out


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less the agreement of unrelated sets.

    Least values of unrelated sets of sizes m and n fall into one cell of
    relative width 2^-10 with probability 0.72 * 2^-10 * mn / (m + n)^2.
    """
    chance = 0.72 * 2.0**-MANTISSA_BITS * size_a * size_b / np.maximum(size_a + size_b, 1) ** 2
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def _whole_set(sets: list[np.ndarray]) -> list[pa.Array]:
    """Size and two sums of hashes, which only equal sets share."""
    sums = [np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], dtype=np.uint64) for salt in (3, 5)]
    return [pa.array([len(s) for s in sets], pa.int64()), *(pa.array(x.view(np.int64)) for x in sums)]


def _sketch(shingle_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = shingle_sets(block.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"), block.column("text_hash"), *_whole_set(sets),
                    pa.array([r.tobytes() for r in registers(sets)], pa.binary()),
                ],
                ["doc_id", "text_hash", *WHOLE_SET, "registers"],
            )

    return run


def _bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = np.array([np.frombuffer(r.as_py(), dtype=np.uint64) for r in batch.column("registers")])
        if not len(packed):
            continue
        keys = mix(packed + np.arange(1, packed.shape[1] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        ids = batch.column("id").take(pa.array(np.repeat(np.arange(len(packed)), packed.shape[1])))
        yield pa.RecordBatch.from_arrays([ids, pa.array(keys.reshape(-1).view(np.int64))], ["id", "band"])


def _sets(shingle_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = shingle_sets(block.column("text"), shingle_words)
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            values = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.ListArray.from_arrays(pa.array(offsets), values)], ["id", "shingles"]
            )

    return run


@F.arrow_udf(DoubleType())
def _estimate(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
    left, right = (np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint16).reshape(-1, BUCKETS) for x in (a, b))
    return pa.array(estimated_similarity(left, right, *(x.to_numpy().astype(float) for x in (size_a, size_b))))


def _confirmed(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*(F.col(c).alias(name if c == "id" else f"{name}_{c}") for c in table.columns))

    near = (
        pairs.join(side(sketches, "a"), "a")
        .join(side(sketches, "b"), "b")
        .where("100 * least(a_n_shingles, b_n_shingles) >= %d * greatest(a_n_shingles, b_n_shingles)" % percent)
        .withColumn("estimate", _estimate("a_registers", "b_registers", "a_n_shingles", "b_n_shingles"))
        .where(F.col("estimate") >= percent / 100 - ESTIMATE_MARGIN)
        .select("a", "b")
    )
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    either = F.size("a_shingles") + F.size("b_shingles") - common
    return (
        near.join(side(sets, "a"), "a").join(side(sets, "b"), "b").where(100 * common >= percent * either).select("a", "b")
    )


def _links_in_block(percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets = table.column("shingles").combine_chunks()
        offsets = sets.offsets.to_numpy()
        flat = sets.values.to_numpy()[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        values, flat = np.unique(flat, return_inverse=True)
        sizes = np.diff(offsets)
        searched = table.column("searched").to_numpy()
        component = table.column("component").to_numpy()
        marked, found = np.zeros(len(values), dtype=np.int64), []
        for row in np.flatnonzero(searched):
            own = flat[offsets[row] : offsets[row + 1]]
            marked[own] = 1
            common = np.add.reduceat(marked[flat], offsets[:-1])
            marked[own] = 0
            linked = 100 * common >= percent * (sizes + sizes[row] - common)
            others = np.flatnonzero(linked & ~searched & (component != component[row]))
            _, one_of_each = np.unique(component[others], return_index=True)
            found += [(row, other) for other in others[one_of_each]]
        a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
        ids = table.column("id").combine_chunks()
        return pa.Table.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])

    return run


def _links_within(spokes: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between classes of one hub that lie in different components.

    One of the two is always outside the hub's component; only those are
    searched for.  A hub's classes are dealt out to blocks of about
    ``BLOCK_SHINGLES`` shingles, and every block is compared with every other,
    so that no task holds a whole group.
    """
    members = spokes.union(spokes.select("hub", "hub").distinct()).join(groups, "id", "left")
    members = members.withColumn("component", F.coalesce("component", "id")).join(
        sets.select("id", F.size("shingles").alias("size")), "id"
    )
    hubs = (
        members.groupBy("hub").agg(
            F.count("*").alias("classes"), F.sum("size").alias("size"), F.min("component").alias("low"),
            F.max("component").alias("high"), F.max(F.when(F.col("id") == F.col("hub"), F.col("component"))).alias("main"),
        )
        .where("classes > 2 and low < high")
        .select("hub", "main", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    )
    placed = members.drop("size").join(hubs, "hub").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    searched = placed.where("component <> main").select(
        "hub", "id", "component", F.lit(True).alias("searched"), F.col("own").alias("row"), every.alias("column")
    )
    against = placed.select(
        "hub", "id", "component", F.lit(False).alias("searched"), every.alias("row"), F.col("own").alias("column")
    )
    kind = spokes.schema["id"].dataType.simpleString()
    return (
        searched.union(against).join(sets, "id").groupBy("hub", "row", "column")
        .applyInArrow(_links_in_block(percent), f"a {kind}, b {kind}").distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word runs have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns a row
    per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links, its own included),
    ``kept`` (it is that smallest id) and ``text_hash`` (``xxhash64`` of the text).

    A text of fewer words than a run has its whole sequence as its one run.  A
    null text or one without words has an empty set and no links.  Rows with a
    null id have no links, a null ``component_id``, and are kept.  Rows that
    repeat an id are judged each by its own text.  An empty table gives an
    empty result.

    Equal sets fold into one class before any comparison.  In a shared band
    every class is compared with the hub, the one that shares most bands in
    all.  Classes that this leaves outside their hub's component are then
    compared with the other classes of the same hub.
    """
    space = Workspace(docs, "near-duplicates")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    whole_set = "n_shingles long, sum_1 long, sum_2 long"
    sketched = space.save(
        texts.mapInArrow(_sketch(shingle_words), f"doc_id {id_type}, text_hash long, {whole_set}, registers binary")
        .withColumn("row", F.monotonically_increasing_id())
    )
    # A class is named by its first row, since an id may come with several texts.
    classes = space.save(
        sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*WHOLE_SET)
        .agg(F.min("row").alias("id"), F.min("doc_id").alias("first_doc"))
    )
    sketches = space.save(
        sketched.withColumnRenamed("row", "id").join(classes, "id", "left_semi").select("id", "doc_id", "text_hash", "n_shingles", "registers")
    )

    bands = sketches.select("id", "registers").mapInArrow(_bands, "id long, band long")
    shared_bands = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    shared = space.save(bands.join(shared_bands, "band"))
    busy = shared.groupBy("id").agg(F.sum("members").alias("busy"))
    hubs = shared.join(busy, "id").groupBy("band").agg(F.max(F.struct("busy", "id")).alias("hub"))
    spokes = shared.join(hubs.select("band", F.col("hub.id").alias("b")), "band").where("id <> b")
    pairs_of_hub = space.save(spokes.select("id", F.col("b").alias("hub")).distinct())
    pairs = pairs_of_hub.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()

    wanted = sketches.select("id", "doc_id", "text_hash").join(shared.select("id").distinct(), "id", "left_semi")
    sets = space.save(
        texts.join(wanted, ["doc_id", "text_hash"]).select("id", "text").mapInArrow(_sets(shingle_words), "id long, shingles array<long>")
    )
    slim = sketches.select("id", "n_shingles", "registers")
    links = space.save(_confirmed(pairs, slim, sets, percent))
    groups = connected_components(links, space)

    more = space.save(_links_within(pairs_of_hub, groups, sets, percent))
    groups = connected_components(links.union(more), space)

    least = groups.join(classes, "id").groupBy("component").agg(F.min("first_doc").alias("least"))
    found = classes.join(groups.join(least, "component").select("id", "least"), "id", "left").select(
        *WHOLE_SET, F.coalesce("least", "first_doc").alias("least")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id"))
    return (
        sketched.join(found, WHOLE_SET, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), "text_hash")
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"), "text_hash")
    )


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates among all documents, on runs of four words."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=4)

"""Mix sources to target weights, with exact quotas per output shard.

The documents of a source lie end to end in a hashed order; this line of words
is cut into blocks.  A source's target is a number of blocks: so many whole
passes over the line and part of one more.  A splitting tree deals these quotas
out: from the root on, every node gives half of its blocks to its left child,
and how many of them come from each source is a multivariate hypergeometric
draw, so that every shard is a uniform sample of the mixture of an exact size.
Shards then own disjoint ranges of each source's permuted blocks; a document
belongs to the shard of its first block.

Everything is DataFrame and SQL expressions.  The tree works on one row per
node with one entry per source; documents never leave their partition but for
the running sums, which are taken in 1,024 hashed buckets per source, so that a
source of any size spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import Workspace

WORD = "[^\\x20\\x09-\\x0D]+"


def _hypergeometric(total: str, marked: str, drawn: str, uniform: str) -> str:
    """SQL for the number of marked items among ``drawn`` of ``total``, by inversion of ``uniform``.

    Weights are followed outwards from the mode, where they are greatest, as
    far as twelve standard deviations.
    """
    up = "a.weight * (p.marked - k + 1) * (p.drawn - k + 1) / (k * (p.total - p.marked - p.drawn + k))"
    down = "a.weight * (k + 1) * (p.total - p.marked - p.drawn + k + 1) / ((p.marked - k) * (p.drawn - k))"

    def fold(values: str, weight: str, limit: str) -> str:
        return (
            f"aggregate({values}, named_struct('weight', 1D, 'sum', 0D, 'pick', -1L), (a, k) -> named_struct("
            f"'weight', {weight}, 'sum', a.sum + {weight}, "
            f"'pick', if(a.pick < 0 and a.sum + {weight} >= {limit}, k, a.pick)))"
        )

    above = "if(p.high > p.mode, sequence(p.mode + 1, p.high), cast(array() as array<bigint>))"
    below = "if(p.low < p.mode, sequence(p.mode - 1, p.low, -1L), cast(array() as array<bigint>))"
    spread = "cast(12 * sqrt(p.drawn * p.marked / greatest(p.total, 1) + 1) as bigint)"
    steps = [
        f"named_struct('total', {total}, 'marked', {marked}, 'drawn', {drawn}, 'uniform', {uniform})",
        f"named_struct('total', p.total, 'marked', p.marked, 'drawn', p.drawn, 'uniform', p.uniform, 'spread', {spread}, "
        "'mode', least(p.drawn, p.marked, cast(floor((p.drawn + 1D) * (p.marked + 1D) / (p.total + 2D)) as bigint)))",
        "named_struct('total', p.total, 'marked', p.marked, 'drawn', p.drawn, 'uniform', p.uniform, 'mode', p.mode, "
        "'low', greatest(0L, p.drawn - p.total + p.marked, p.mode - p.spread), "
        "'high', least(p.drawn, p.marked, p.mode + p.spread))",
        "named_struct('total', p.total, 'marked', p.marked, 'drawn', p.drawn, 'uniform', p.uniform, 'mode', p.mode, "
        f"'low', p.low, 'high', p.high, 'up', {fold(above, up, '1e308')}.sum, 'down', {fold(below, down, '1e308')}.sum)",
        "named_struct('total', p.total, 'marked', p.marked, 'drawn', p.drawn, 'mode', p.mode, 'low', p.low, "
        "'high', p.high, 'up', p.up, 'limit', p.uniform * (1 + p.up + p.down) - 1)",
        f"if(p.limit <= 0, p.mode, if(p.limit <= p.up, {fold(above, up, 'p.limit')}.pick, "
        f"greatest(p.low, {fold(below, down, 'p.limit - p.up')}.pick)))",
    ]
    bound = f"array({steps[0]})"
    for step in steps[1:]:
        bound = f"transform({bound}, p -> {step})"
    return f"{bound}[0]"


def deal_quotas(quotas: DataFrame, levels: int, seed: int = 0) -> DataFrame:
    """Deal the blocks of every source out to 2^levels shards: (number, shard, blocks).

    ``quotas`` has a row per source: ``number`` and ``quota``.  Shards differ
    in size by ``levels`` blocks at most, and the shares of a source add up to
    its quota.
    """
    entry = F.struct("number", F.col("quota").alias("blocks"))
    nodes = quotas.agg(F.array_sort(F.collect_list(entry)).alias("quotas")).select(F.lit(0).alias("node"), "quotas")
    draw = _hypergeometric(
        "t.total", "q.blocks", "t.wanted", f"pmod(xxhash64({seed}L, level, node, q.number), 1L << 53) / cast(1L << 53 as double)"
    )
    size = "aggregate(quotas, 0L, (n, q) -> n + q.blocks)"
    left = (
        f"aggregate(quotas, named_struct('total', {size}, 'wanted', ({size} + 1) div 2, "
        "'given', cast(array() as array<struct<number:int,blocks:bigint>>)), "
        f"(t, q) -> transform(array({draw}), d -> named_struct('total', t.total - q.blocks, 'wanted', t.wanted - d, "
        "'given', concat(t.given, array(named_struct('number', q.number, 'blocks', d)))))[0]).given"
    )
    right = "zip_with(quotas, given, (q, g) -> named_struct('number', q.number, 'blocks', q.blocks - g.blocks))"
    for level in range(levels):
        halves = nodes.withColumn("level", F.lit(level)).withColumn("given", F.expr(left)).withColumn("rest", F.expr(right))
        nodes = halves.select(F.col("node") * 2, F.posexplode(F.array("given", "rest")).alias("side", "quotas")).select(
            (F.col("(node * 2)") + F.col("side")).alias("node"), "quotas"
        )
    return nodes.select(F.col("node").alias("shard"), F.inline("quotas"))


def source_targets(sizes: DataFrame, weight: Column, limit: float = 3.0) -> DataFrame:
    """Add ``number`` (sources by code point, null last) and ``target`` to the ``source_size`` of each source.

    Sources share the size of all by ``weight``, an expression that may use
    ``number``.  No target exceeds ``limit`` times its source's size; what is
    cut off goes to the others by weight.
    """
    every = Window.partitionBy()
    by_name = every.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("number", F.row_number().over(by_name)).withColumn("weight", weight.cast("double"))
    most = limit * F.col("source_size")
    fill = every.orderBy(most / F.col("weight"), "number")
    upto = fill.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(upto), F.lit(0.0))) / F.sum("weight").over(
        fill.rowsBetween(0, Window.unboundedFollowing)
    )
    levels = weighed.withColumn("level", level)
    reached = F.min(F.when(F.col("level") * F.col("weight") <= most, F.struct(most / F.col("weight"), "number", "level"))).over(
        every
    )
    return levels.withColumn("target", F.least(most, reached["level"] * F.col("weight"))).drop("level", "weight")


def mix_sources(
    docs: DataFrame, weight: Column, limit: float = 3.0, block_words: int = 32, levels: int = 3, seed: int = 0
) -> DataFrame:
    """Decide how often and in which shard every document goes into the mixture.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored.  Adds
    ``size`` (words), ``source_size``, ``target`` (words wanted of its source),
    ``taken`` (words taken, repeats counted) and ``draws``: an array of
    ``shard``, ``place`` (random order inside the shard) and ``n_words``.
    Every pass draws whole documents; only the one where the last pass ends is
    cut, after a block of ``block_words`` words, so that a source misses its
    target by less than a block.

    A null or empty text has size 0 and no draws.  A null source is a source
    of its own.  Rows that repeat are separate documents.  The same rows and
    seed give the same mixture.
    """
    space = Workspace(docs, "mixture")
    order = F.xxhash64(F.lit(seed), "doc_id", "source")
    sized = docs.select(
        "doc_id", "text", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("order"), F.shiftrightunsigned(order, 54).alias("bucket"),
    )
    buckets = space.save(sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")))
    sources = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weight, limit)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    part = F.round((F.col("target") - F.col("passes") * F.col("source_size")) / block_words).cast("long")
    quotas = space.save(
        sources.withColumn("passes", passes)
        .withColumn("blocks", blocks)
        .withColumn("part", F.least(part, "blocks"))
        .withColumn("quota", F.col("passes") * F.col("blocks") + F.col("part"))
    )
    shares = deal_quotas(quotas, levels, seed)
    ends = F.sum("blocks").over(Window.partitionBy("number").orderBy("shard"))
    bounds = shares.withColumn("end", ends).groupBy("number").agg(F.array_sort(F.collect_list("end")).alias("ends"))
    plans = quotas.join(bounds, "number").drop("number", "quota")

    before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")
    lines = buckets.withColumn("before", before).alias("l").join(plans.alias("p"), F.expr("l.source <=> p.source"))
    lines = space.save(lines.drop(F.col("p.source")).withColumnRenamed("source", "line").withColumnRenamed("bucket", "at"))
    inside = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    placed = sized.withColumn("inside", inside - F.col("size")).join(
        lines, F.expr("source <=> line and bucket = at")
    )
    # The documents' words inside the last, partial pass, which ends after `part` blocks of the line.
    rest = f"least(size, part * {block_words} - start)"
    draws = f"""transform(filter(transform(sequence(0L, passes), n -> named_struct(
            'k', n * blocks + start div {block_words}, 'n_words', if(n < passes, size, {rest}))), d -> d.n_words > 0),
        d -> named_struct('shard', size(filter(ends, e -> e <= d.k)), 'place', xxhash64({seed}L, d.k, order),
            'n_words', d.n_words))"""
    return (
        placed.withColumn("start", F.col("before") + F.col("inside"))
        .withColumn("draws", F.expr(draws))
        .withColumn("taken", F.expr("aggregate(draws, 0L, (n, d) -> n + d.n_words)"))
        .select("doc_id", "text", "source", "size", "source_size", "target", "taken", "draws")
    )


def mixed_texts(mixture: DataFrame) -> DataFrame:
    """The texts of the mixture in shuffled order: ``shard``, ``doc_id``, ``source`` and ``text``, a row per draw.

    A whole document keeps its text as it is; of a cut one, the first
    words are joined by single spaces.
    """
    words = F.filter(F.split("text", "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    piece = F.array_join(F.slice(words, 1, F.col("n_words").cast("int")), " ")
    return (
        mixture.select("doc_id", "source", "text", "size", F.inline("draws"))
        .withColumn("text", F.when(F.col("n_words") == F.col("size"), F.col("text")).otherwise(piece))
        .repartitionByRange("shard", "place")
        .sortWithinPartitions("shard", "place")
        .select("shard", "doc_id", "source", "text")
    )


def document_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents with sources weighing 1, 2, 3, 1, 2, 3 and so on."""
    weight = (F.col("number") - 1) % 3 + 1
    mixture = mix_sources(spark.read.parquet(f"{tables}/documents.parquet"), weight)
    return mixture.select("doc_id", "size", "source_size", "target", "taken")

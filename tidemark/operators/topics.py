"""Analytics over topic records: volume, keys, offsets, time order, encoding.

Every function takes a record DataFrame (see :mod:`tidemark.sources.records`)
and returns an aggregate.  Aggregations are hash aggregates with a partial
(map-side) step, so a hot key or partition is pre-aggregated before the
shuffle.  Order-dependent measures use :mod:`tidemark.operators.sequence`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.binary import is_valid_utf8
from tidemark.functions.time import millis_between, utc_hour
from tidemark.operators.sequence import offset_bucket, with_previous, with_prior_max
from tidemark.sources.records import RECORD_KEY, distinct_records

PART = ["topic", "partition"]


def top_keys(records: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-null keys per topic, ranked 1..k.

    Ties go to the smaller key bytes (unsigned order, as Spark compares
    binary).  The ``row_number() <= k`` filter lets Spark insert a partial
    per-group limit before the shuffle, so each task forwards at most ``k``
    keys per topic.
    """
    counts = (
        distinct_records(records.select(*RECORD_KEY, "key"))
        .where(F.col("key").isNotNull())
        .groupBy("topic", "key")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("topic", F.col("rank").cast("int").alias("rank"), "key", "records")
    )


def key_skew(records: DataFrame) -> DataFrame:
    """Per topic partition: records, distinct keys and the dominant key's share."""
    per_key = (
        distinct_records(records.select(*RECORD_KEY, "key"))
        .groupBy(*PART, "key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Smallest (-count, key) is the most frequent key, ties by smaller bytes.
    best = F.min(F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg"), "key")))
    agg = per_key.groupBy(*PART).agg(
        F.sum("n").alias("records"),
        F.count("key").alias("distinct_keys"),
        best.alias("top"),
    )
    top_records = F.coalesce(-F.col("top.neg"), F.lit(0)).cast("bigint")
    return agg.select(
        *PART,
        F.col("records").cast("bigint").alias("records"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        F.col("top.key").alias("top_key"),
        F.when(F.col("top").isNotNull(), top_records).alias("top_key_records"),
        F.when(F.col("top").isNotNull(), top_records / F.col("records"))
        .otherwise(F.lit(0.0))
        .alias("top_key_share"),
    )


#: What the volume reports need of key and value, taken before copies are removed, so that no payload is shuffled.
PAYLOAD_SIZES = (
    "octet_length(coalesce(key, X'')) AS key_size", "octet_length(coalesce(value, X'')) AS value_size",
    "key IS NOT NULL AS keyed",
)


def hourly_throughput(records: DataFrame) -> DataFrame:
    """Records, key and value bytes and keyed records per topic and producer hour."""
    return (
        distinct_records(records.selectExpr(*RECORD_KEY, *PAYLOAD_SIZES, "timestamp"))
        .groupBy("topic", utc_hour(F.col("timestamp")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("key_size").alias("key_bytes"),
            F.sum("value_size").alias("value_bytes"),
            F.count_if("keyed").alias("keyed"),
        )
    )


def partition_stats(records: DataFrame) -> DataFrame:
    """Per topic partition: records, logical bytes, first and last timestamp."""
    return (
        distinct_records(records.selectExpr(*RECORD_KEY, *PAYLOAD_SIZES, "timestamp"))
        .groupBy(*PART)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.col("key_size") + F.col("value_size")).alias("bytes"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )


def configured_partitions(catalog: DataFrame) -> DataFrame:
    """One row per configured ``(topic, partition)`` of a topic catalog."""
    return catalog.where("partitions > 0").select(
        "topic",
        F.explode(F.sequence(F.lit(0), F.col("partitions") - 1)).alias("partition"),
    ).where(F.col("partition").isNotNull())


def partition_sizes(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Size and time span of every configured partition, idle ones included.

    Partitions holding records outside the configured range are kept too.
    """
    stats = partition_stats(records)
    return configured_partitions(catalog).join(stats, PART, "full_outer").select(
        *PART,
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        "first_ts",
        "last_ts",
    )


def message_totals(spark: SparkSession, records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Messages held in each listed topic, counted as rows; 0 for an empty topic."""
    wanted = spark.createDataFrame([(t,) for t in topics], "topic string")
    counts = (
        distinct_records(records.select(*RECORD_KEY).where(F.col("topic").isin(list(topics))))
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return wanted.join(counts, "topic", "left").select(
        "topic", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")
    )


def offset_coverage(records: DataFrame) -> DataFrame:
    """First and last offset, records held, offsets missing and the largest gap."""
    offsets = records.select(*RECORD_KEY).distinct()
    with_prev = with_previous(offsets, PART, ["offset"], offset_bucket(), ["offset"])
    gap = F.col("offset") - F.col("prev_offset") - 1
    return (
        with_prev.groupBy(*PART)
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.max(gap), F.lit(0)).alias("largest_gap"),
        )
        .select(
            *PART,
            "first_offset",
            "last_offset",
            "records",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
            F.col("largest_gap").cast("bigint").alias("largest_gap"),
        )
    )


def out_of_order(records: DataFrame) -> DataFrame:
    """Records whose timestamp is earlier than one at a smaller offset of the partition."""
    recs = distinct_records(records.select(*RECORD_KEY, "timestamp"))
    prior = with_prior_max(recs, PART, ["offset"], offset_bucket(), "timestamp")
    late = F.col("timestamp") < F.col("prior_max")
    return prior.groupBy(*PART).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("out_of_order"),
        F.coalesce(
            F.max(F.when(late, millis_between(F.col("prior_max"), F.col("timestamp")))), F.lit(0)
        )
        .cast("bigint")
        .alias("max_delay_ms"),
    )


def redelivery(records: DataFrame) -> DataFrame:
    """Archived rows, distinct records and redelivered copies per topic partition."""
    per_record = records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return per_record.groupBy(*PART).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("copies") > 1).alias("duplicated_records"),
    )


def encoding_report(records: DataFrame) -> DataFrame:
    """Per topic: null keys and values, and those that are not valid UTF-8."""
    recs = distinct_records(records.select(*RECORD_KEY, *(is_valid_utf8(F.col(c)).alias(c) for c in ("key", "value"))))
    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(~F.col("key")).alias("bad_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(~F.col("value")).alias("bad_values"),
    )


def approx_distinct_keys(records: DataFrame, lg_k: int = 15) -> DataFrame:
    """Estimated distinct non-null keys per topic and hour, in one pass.

    Uses Apache DataSketches HLL sketches (``hll_sketch_agg``), merged
    map-side: memory per group is bounded by ``2**lg_k`` registers however
    many keys a group holds.  While a group is small the sketch keeps a list
    of hashed coupons, so small counts come out exact in practice; large
    ones have a relative standard error of about ``1.04 / sqrt(2**lg_k)``
    (0.6% at the default).  The sketches merge, so hourly estimates can be
    rolled up with ``hll_union_agg``.
    """
    # The sketch leaves out empty keys but not their hashes.
    key_hash = F.when(F.col("key").isNotNull(), F.xxhash64("key"))
    recs = distinct_records(records.select(*RECORD_KEY, key_hash.alias("key_hash"), "timestamp"))
    return recs.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("key_hash", lg_k)).cast("double").alias("distinct_keys"),
    )


def retention_overdue(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records held beyond their topic's retention, per topic.

    A record is overdue when its timestamp is more than ``retention_hours``
    before the newest record of its topic; topics with unlimited retention
    (null hours) have none.  One row per catalog topic with records.
    """
    recs = distinct_records(records.selectExpr(*RECORD_KEY, "timestamp", *PAYLOAD_SIZES))
    newest = recs.groupBy("topic").agg(F.max("timestamp").alias("newest"))
    limits = catalog.select("topic", "retention_hours")
    horizon = F.col("newest") - F.make_dt_interval(hours=F.col("retention_hours"))
    marked = recs.join(newest, "topic").join(limits, "topic").withColumn(
        "overdue", F.col("retention_hours").isNotNull() & (F.col("timestamp") < horizon)
    )
    return marked.groupBy("topic", "retention_hours").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("overdue").alias("overdue_records"),
        F.coalesce(
            F.sum(F.when(F.col("overdue"), F.col("key_size") + F.col("value_size"))), F.lit(0)
        ).cast("bigint").alias("overdue_bytes"),
        F.min(F.when(F.col("overdue"), F.col("timestamp"))).alias("oldest_overdue"),
    )


def replica_differences(records: DataFrame, source: str, replica: str) -> DataFrame:
    """Positions where a replica departs from its source: ``missing``, ``extra`` or ``changed`` records.

    Keys and values are reduced to SHA-256 digests before the shuffle.
    """
    content = F.struct(F.sha2("key", 256).alias("key"), F.sha2("value", 256).alias("value"), "timestamp")
    rows = records.where(F.col("topic").isin(source, replica)).select("topic", "partition", "offset", content.alias("content"))
    sides = rows.groupBy("partition", "offset").agg(
        F.max(F.when(F.col("topic") == source, F.col("content"))).alias("source"),
        F.max(F.when(F.col("topic") == replica, F.col("content"))).alias("replica"),
    )
    kind = F.when(F.col("replica").isNull(), "missing").when(F.col("source").isNull(), "extra").otherwise("changed")
    return sides.where(~F.col("source").eqNullSafe(F.col("replica"))).select("partition", "offset", kind.alias("difference"))

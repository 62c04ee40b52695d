"""Jobs over the topic record archive: volume, keys, offsets, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import topics as ops
from tidemark.sources.records import distinct_records, resolve_topic_name
from tidemark.sources.tables import read_table

RECORDS = "topic_records"

# Distinct records of the archive, shared by the reference SQL below.
_DISTINCT = """
WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS _k FROM topic_records
  ) WHERE _k = 1
)
"""


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic record archive of a table folder."""
    return read_table(spark, tables_dir, RECORDS)


def top_keys_per_topic(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five most frequent message keys of each topic."""
    return ops.top_keys(records(spark, tables_dir), k)


TOP_KEYS_PER_TOPIC_SQL = _DISTINCT + """
SELECT topic, CAST(rk AS INTEGER) AS rank, key, records FROM (
  SELECT topic, key, count(*) AS records,
         row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, key ASC) AS rk
  FROM r WHERE key IS NOT NULL GROUP BY topic, key
) WHERE rk <= 5
"""


def hot_key_partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant key and its share of each topic partition's records."""
    return ops.key_skew(records(spark, tables_dir))


HOT_KEY_PARTITION_SKEW_SQL = _DISTINCT + """
, k AS (SELECT topic, "partition", key, count(*) AS n FROM r GROUP BY ALL),
t AS (
  SELECT topic, "partition", key AS top_key, n AS top_key_records FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, key) AS rk
    FROM k WHERE key IS NOT NULL) WHERE rk = 1
)
SELECT a.topic, a."partition", a.records, a.distinct_keys, t.top_key, t.top_key_records,
       coalesce(t.top_key_records / a.records, 0.0) AS top_key_share
FROM (SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS records, count(key) AS distinct_keys FROM k GROUP BY ALL) a
LEFT JOIN t USING (topic, "partition")
"""


def topic_hourly_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and payload bytes per topic and hour of producer time."""
    return ops.hourly_throughput(records(spark, tables_dir))


TOPIC_HOURLY_THROUGHPUT_SQL = _DISTINCT + """
SELECT topic, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour, count(*) AS records,
       CAST(sum(coalesce(octet_length(key), 0)) AS BIGINT) AS key_bytes,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes,
       count(key) AS keyed
FROM r GROUP BY ALL
"""


def partition_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and time span of every configured partition, idle ones included."""
    return ops.partition_sizes(records(spark, tables_dir), read_table(spark, tables_dir, "topic_catalog"))


PARTITION_SIZE_REPORT_SQL = _DISTINCT + """
, c AS (SELECT topic, CAST(p AS INTEGER) AS "partition" FROM topic_catalog, range(partitions) t(p)),
s AS (SELECT topic, "partition", count(*) AS records,
             CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT) AS bytes,
             min("timestamp" AT TIME ZONE 'UTC') AS first_ts, max("timestamp" AT TIME ZONE 'UTC') AS last_ts
      FROM r GROUP BY ALL)
SELECT coalesce(c.topic, s.topic) AS topic, coalesce(c."partition", s."partition") AS "partition",
       coalesce(records, 0) AS records, coalesce(bytes, 0) AS bytes, first_ts, last_ts
FROM c FULL OUTER JOIN s ON c.topic = s.topic AND c."partition" = s."partition"
"""

TOTALS_TOPICS = ["/srv/chat:room_general", "/srv/ops:heartbeat", "legacy_events", "/srv/fleet:telemetry_apac"]


def topic_message_totals(spark: SparkSession, tables_dir: str, topics=tuple(TOTALS_TOPICS)) -> DataFrame:
    """Messages held in each of a chosen list of topics."""
    return ops.message_totals(spark, records(spark, tables_dir), list(topics))


TOPIC_MESSAGE_TOTALS_SQL = _DISTINCT + """
SELECT w.topic, count(r.topic) AS messages
FROM (VALUES ('/srv/chat:room_general'), ('/srv/ops:heartbeat'), ('legacy_events'),
             ('/srv/fleet:telemetry_apac')) w(topic)
LEFT JOIN r ON r.topic = w.topic GROUP BY w.topic
"""


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset coverage per topic partition: range, records, missing, largest gap."""
    return ops.offset_coverage(records(spark, tables_dir))


OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
g AS (SELECT *, "offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS gap FROM o)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing, coalesce(max(gap), 0) AS largest_gap
FROM g GROUP BY ALL
"""


def out_of_order_timestamp_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records timestamped earlier than a record at a smaller offset, per partition."""
    return ops.out_of_order(records(spark, tables_dir))


OUT_OF_ORDER_TIMESTAMP_REPORT_SQL = _DISTINCT + """
, p AS (SELECT topic, "partition", "timestamp" AS ts,
               max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
        FROM r)
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE ts < prior) AS out_of_order,
       coalesce(max(CASE WHEN ts < prior THEN (epoch_us(prior) - epoch_us(ts)) // 1000 END), 0) AS max_delay_ms
FROM p GROUP BY ALL
"""


def redelivered_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered copies of records per topic partition in the archive."""
    return ops.redelivery(records(spark, tables_dir))


REDELIVERED_RECORD_REPORT_SQL = """
WITH c AS (SELECT topic, "partition", "offset", count(*) AS n FROM topic_records GROUP BY ALL)
SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS rows, count(*) AS records,
       CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows,
       count(*) FILTER (WHERE n > 1) AS duplicated_records
FROM c GROUP BY ALL
"""


def invalid_utf8_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records whose key or value is null or not valid UTF-8."""
    return ops.encoding_report(records(spark, tables_dir))


def approx_distinct_keys_per_topic_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct message keys per topic and hour (mergeable HLL sketches)."""
    return ops.approx_distinct_keys(records(spark, tables_dir))


DEFAULT_STREAM = "/srv/fleet"
REQUESTED_NAMES = ["telemetry_eu", "alerts", "/srv/chat:room_ops", "nosuch"]


def default_stream_scoping(
    spark: SparkSession, tables_dir: str, default_stream: str = DEFAULT_STREAM, names=tuple(REQUESTED_NAMES)
) -> DataFrame:
    """Resolve requested topic names against a default stream and count their records."""
    resolved = [(n, resolve_topic_name(n, default_stream)) for n in names]
    wanted = spark.createDataFrame(resolved, "name string, topic string")
    recs = records(spark, tables_dir).where(F.col("topic").isin([t for _, t in resolved]))
    counts = distinct_records(recs.select("topic", "partition", "offset")).groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages")
    )
    return wanted.join(counts, "topic", "left").select(
        "name", "topic", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")
    )


DEFAULT_STREAM_SCOPING_SQL = _DISTINCT + """
SELECT w.name, w.topic, count(r.topic) AS messages
FROM (VALUES ('telemetry_eu', '/srv/fleet:telemetry_eu'), ('alerts', '/srv/fleet:alerts'),
             ('/srv/chat:room_ops', '/srv/chat:room_ops'), ('nosuch', '/srv/fleet:nosuch')) w(name, topic)
LEFT JOIN r ON r.topic = w.topic GROUP BY w.name, w.topic
"""

PUBLISH_TOPIC, PUBLISH_PARTITIONS = "/srv/load:bench_replica", 3


def publish_text_lines(
    spark: SparkSession, tables_dir: str, topic: str = PUBLISH_TOPIC, partitions: int = PUBLISH_PARTITIONS,
    out_path: str | None = None,
) -> DataFrame:
    """Publish every text line as an unkeyed message of a topic and read the records back.

    The line's arrival time is the producer time; offsets start at 0 in each
    of the topic's partitions (or continue a record folder's records).
    """
    from tidemark.operators.publishing import publish
    from tidemark.session import work_dir

    out = out_path or work_dir(spark, "published")
    lines = read_table(spark, tables_dir, "timed_lines").select("value", "file_time")
    published = publish(lines, topic, partitions, F.col("value"), timestamp=F.col("file_time"))
    published.write.mode("errorifexists").partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select("key", "value", "topic", "partition", "offset", "timestamp")


def retention_overdue_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the archive holds beyond each topic's retention, counted per topic."""
    return ops.retention_overdue(records(spark, tables_dir), read_table(spark, tables_dir, "topic_catalog"))


RETENTION_OVERDUE_RECORDS_SQL = _DISTINCT + """
, n AS (SELECT topic, max("timestamp") AS newest FROM r GROUP BY topic),
m AS (SELECT r.*, c.retention_hours,
             c.retention_hours IS NOT NULL AND r."timestamp" < n.newest - to_hours(c.retention_hours) AS overdue
      FROM r JOIN n USING (topic) JOIN topic_catalog c USING (topic))
SELECT topic, retention_hours, count(*) AS records, count(*) FILTER (WHERE overdue) AS overdue_records,
       CAST(coalesce(sum(CASE WHEN overdue THEN coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0) END), 0) AS BIGINT)
         AS overdue_bytes,
       min(CASE WHEN overdue THEN "timestamp" AT TIME ZONE 'UTC' END) AS oldest_overdue
FROM m GROUP BY topic, retention_hours
"""


def replica_reconciliation(
    spark: SparkSession, tables_dir: str, source: str = "/srv/load:bench", replica: str = "/srv/load:bench_replica"
) -> DataFrame:
    """Records that are missing, extra or changed in a topic's replica."""
    return ops.replica_differences(records(spark, tables_dir), source, replica)


REPLICA_RECONCILIATION_SQL = _DISTINCT + """
, s AS (SELECT * FROM r WHERE topic = '/srv/load:bench'), c AS (SELECT * FROM r WHERE topic = '/srv/load:bench_replica')
SELECT coalesce(s."partition", c."partition") AS "partition", coalesce(s."offset", c."offset") AS "offset",
       CASE WHEN c.topic IS NULL THEN 'missing' WHEN s.topic IS NULL THEN 'extra' ELSE 'changed' END AS difference
FROM s FULL JOIN c ON s."partition" = c."partition" AND s."offset" = c."offset"
WHERE s.topic IS NULL OR c.topic IS NULL OR s.key IS DISTINCT FROM c.key OR s.value IS DISTINCT FROM c.value
      OR s."timestamp" IS DISTINCT FROM c."timestamp"
"""

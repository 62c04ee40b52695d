"""Jobs over consumer cursors: current cursors, lag, rewinds, unread records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import delivery
from tidemark.operators import offsets as ops
from tidemark.plans.topics import records
from tidemark.session import path_exists, work_dir
from tidemark.sources.cursors import CURSOR_KEY, current_cursors
from tidemark.sources.records import distinct_records
from tidemark.sources.tables import read_table

COMMITS = "cursor_commits"

# Current cursor per key: latest committed_at, ties by greater commit_id.
_CURRENT = """
WITH cc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY committed_at DESC, commit_id DESC) AS _rk,
           count(*) OVER (PARTITION BY group_id, topic, "partition") AS commits
    FROM (SELECT DISTINCT * FROM cursor_commits)
  ) WHERE _rk = 1
)
"""


def commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cursor commit log of a table folder."""
    return read_table(spark, tables_dir, COMMITS)


def current_cursor_table(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the current cursor table (newest commit per group and partition) and read it back."""
    out = out_path or work_dir(spark, "current-cursors")
    current_cursors(commits(spark, tables_dir)).drop("commit_id").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(
        *CURSOR_KEY, "committed_offset", "consumer_ts", "committed_at", "commits"
    )


CURRENT_CURSOR_TABLE_SQL = _CURRENT + """
SELECT group_id, topic, "partition", committed_offset, consumer_ts AT TIME ZONE 'UTC' AS consumer_ts,
       committed_at AT TIME ZONE 'UTC' AS committed_at, commits FROM cc
"""


def cursor_rewind_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a consumer group's cursor backwards."""
    return ops.rewinds(commits(spark, tables_dir))


CURSOR_REWIND_EVENTS_SQL = """
WITH c AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                                 ORDER BY committed_at, commit_id) AS prev
           FROM (SELECT DISTINCT * FROM cursor_commits))
SELECT commit_id, group_id, topic, "partition", prev AS previous_offset, committed_offset,
       committed_at AT TIME ZONE 'UTC' AS committed_at
FROM c WHERE committed_offset < prev
"""


def consumer_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and partition: producer and committed offsets, times and lag."""
    return ops.consumer_lag(records(spark, tables_dir), commits(spark, tables_dir))


CONSUMER_LAG_REPORT_SQL = _CURRENT + """
, p AS (SELECT topic, "partition", max("offset") AS producer_offset, max("timestamp") AS producer_ts
        FROM topic_records GROUP BY ALL)
SELECT group_id, topic, "partition", producer_offset, producer_ts AT TIME ZONE 'UTC' AS producer_ts,
       committed_offset, consumer_ts AT TIME ZONE 'UTC' AS consumer_ts,
       (epoch_us(producer_ts) - epoch_us(consumer_ts)) // 1000 AS lag_ms,
       CASE WHEN producer_offset IS NOT NULL THEN greatest(producer_offset + 1 - committed_offset, 0) END AS lag_messages
FROM cc LEFT JOIN p USING (topic, "partition")
"""


def topic_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: partitions, activity, messages, size, consumers and largest lag."""
    return ops.topic_summary(
        records(spark, tables_dir), commits(spark, tables_dir), read_table(spark, tables_dir, "topic_catalog")
    )


TOPIC_SUMMARY_REPORT_SQL = _CURRENT + """
, r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records),
s AS (SELECT topic, count(DISTINCT "partition") AS active_partitions, count(*) AS messages,
             CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT) AS logical_bytes
      FROM r GROUP BY topic),
p AS (SELECT topic, "partition", max("offset") AS po FROM topic_records GROUP BY ALL),
l AS (SELECT cc.topic, count(DISTINCT group_id) AS consumers,
             max(CASE WHEN po IS NOT NULL THEN greatest(po + 1 - committed_offset, 0) END) AS max_lag_messages
      FROM cc LEFT JOIN p USING (topic, "partition") GROUP BY cc.topic)
SELECT c.topic, c.partitions, coalesce(active_partitions, 0) AS active_partitions, coalesce(messages, 0) AS messages,
       coalesce(logical_bytes, 0) AS logical_bytes, coalesce(consumers, 0) AS consumers, max_lag_messages
FROM topic_catalog c LEFT JOIN s USING (topic) LEFT JOIN l USING (topic)
"""

UNREAD_GROUP = "ops-collector"
UNREAD_TOPICS = ["/srv/ops:hoststats", "/srv/ops:audit", "/srv/ops:heartbeat"]


def unread_records_for_group(
    spark: SparkSession, tables_dir: str, group: str = UNREAD_GROUP, topics=tuple(UNREAD_TOPICS)
) -> DataFrame:
    """Records a consumer group has not consumed yet, from each current cursor."""
    topics = list(topics)
    recs = distinct_records(
        records(spark, tables_dir).where(F.col("topic").isin(topics)).select("topic", "partition", "offset", "timestamp")
    )
    cursors = ops.group_cursors(commits(spark, tables_dir), group, topics)
    return ops.unread_records(recs, cursors).select("topic", "partition", "offset", "timestamp")


UNREAD_RECORDS_FOR_GROUP_SQL = _CURRENT + """
SELECT DISTINCT r.topic, r."partition", r."offset", r."timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM topic_records r
LEFT JOIN (SELECT * FROM cc WHERE group_id = 'ops-collector') c USING (topic, "partition")
WHERE r.topic IN ('/srv/ops:hoststats', '/srv/ops:audit', '/srv/ops:heartbeat')
  AND (c.committed_offset IS NULL OR r."offset" >= c.committed_offset)
"""

EARLIEST_GROUP = "fleet-dashboard"
EARLIEST_TOPIC = "/srv/fleet:telemetry"


def partition_earliest_offsets(
    spark: SparkSession, tables_dir: str, group: str = EARLIEST_GROUP, topic: str = EARLIEST_TOPIC,
    partitions=tuple(range(6)),
) -> DataFrame:
    """First offset the group would read next in each assigned partition."""
    recs = records(spark, tables_dir).select("topic", "partition", "offset")
    cursors = ops.group_cursors(commits(spark, tables_dir), group, [topic])
    return ops.next_offsets(spark, recs, cursors, topic, list(partitions)).select("topic", "partition", "first_offset")


PARTITION_EARLIEST_OFFSETS_SQL = _CURRENT + """
SELECT '/srv/fleet:telemetry' AS topic, CAST(p.p AS INTEGER) AS "partition",
       (SELECT min(r."offset") FROM topic_records r
         LEFT JOIN (SELECT * FROM cc WHERE group_id = 'fleet-dashboard') c USING (topic, "partition")
         WHERE r.topic = '/srv/fleet:telemetry' AND r."partition" = p.p
           AND (c.committed_offset IS NULL OR r."offset" >= c.committed_offset)) AS first_offset
FROM range(6) p(p)
"""

RESET_GROUP, RESET_TOPIC, RESET_PARTITION, RESET_OFFSET = "chat-render", "/srv/chat:room_general", 0, 1_000_000_000


def cursor_reset_to_offset(
    spark: SparkSession, tables_dir: str, group: str = RESET_GROUP, topic: str = RESET_TOPIC,
    partition: int = RESET_PARTITION, offset: int = RESET_OFFSET, log_dir: str | None = None,
) -> DataFrame:
    """Move one cursor to ``offset + 1`` and show the current cursors afterwards.

    The commit log is the base table plus an append-only log folder that
    receives the new cursor row; other cursors are untouched.
    """
    log = log_dir or work_dir(spark, "cursor-log")
    base = commits(spark, tables_dir)
    known = base.unionByName(spark.read.parquet(log)) if path_exists(spark, log) else base
    ops.reset_cursor_row(spark, known, group, topic, partition, offset).write.mode("append").parquet(log)
    combined = base.unionByName(spark.read.parquet(log))
    return current_cursors(combined).select(*CURSOR_KEY, "committed_offset", "consumer_ts")


CURSOR_RESET_TO_OFFSET_SQL = _CURRENT + """
SELECT group_id, topic, "partition",
       CASE WHEN (group_id, topic, "partition") = ('chat-render', '/srv/chat:room_general', 0)
            THEN 1000000001 ELSE committed_offset END AS committed_offset,
       CASE WHEN (group_id, topic, "partition") = ('chat-render', '/srv/chat:room_general', 0)
            THEN NULL ELSE consumer_ts AT TIME ZONE 'UTC' END AS consumer_ts
FROM cc
UNION ALL
SELECT 'chat-render', '/srv/chat:room_general', 0, 1000000001, NULL
WHERE NOT EXISTS (SELECT 1 FROM cc WHERE (group_id, topic, "partition") = ('chat-render', '/srv/chat:room_general', 0))
"""


def cursor_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every commit, records already produced to its partition but not yet consumed."""
    return ops.pending_at_commits(records(spark, tables_dir), commits(spark, tables_dir)).select(
        "commit_id", "group_id", "topic", "partition", "committed_at", "committed_offset", "pending"
    )


CURSOR_LAG_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM cursor_commits),
r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records)
SELECT c.commit_id, c.group_id, c.topic, c."partition", c.committed_at AT TIME ZONE 'UTC' AS committed_at,
       c.committed_offset, count(r.topic) AS pending
FROM c LEFT JOIN r ON r.topic = c.topic AND r."partition" = c."partition"
  AND r."offset" >= c.committed_offset AND r."timestamp" <= c.committed_at
GROUP BY ALL
"""


def cursor_lag_history_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending records per consumer group and topic partition at the end of each day."""
    return ops.daily_backlog(records(spark, tables_dir), commits(spark, tables_dir))


CURSOR_LAG_HISTORY_BY_DAY_SQL = """
WITH c AS (SELECT DISTINCT * FROM cursor_commits),
r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
last_day AS (SELECT max(d) AS d FROM (
  SELECT CAST(committed_at AT TIME ZONE 'UTC' AS DATE) AS d FROM c
  UNION ALL SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) FROM r)),
k AS (SELECT group_id, topic, "partition", min(CAST(committed_at AT TIME ZONE 'UTC' AS DATE)) AS first_day
      FROM c GROUP BY ALL),
cal AS (SELECT k.group_id, k.topic, k."partition", CAST(g.day AS DATE) AS day
        FROM k, last_day, generate_series(k.first_day, last_day.d, INTERVAL 1 DAY) g(day)),
cur AS (SELECT cal.*, (SELECT c.committed_offset FROM c
                       WHERE c.group_id = cal.group_id AND c.topic = cal.topic AND c."partition" = cal."partition"
                         AND CAST(c.committed_at AT TIME ZONE 'UTC' AS DATE) <= cal.day
                       ORDER BY c.committed_at DESC, c.commit_id DESC LIMIT 1) AS committed_offset
        FROM cal)
SELECT cur.group_id, cur.topic, cur."partition", cur.day, cur.committed_offset,
       (SELECT count(*) FROM r WHERE r.topic = cur.topic AND r."partition" = cur."partition"
          AND r."offset" >= cur.committed_offset
          AND r."timestamp" < (CAST(cur.day + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC')) AS pending
FROM cur
"""


def consumer_catch_up_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long records waited until each consumer group first committed past them."""
    return delivery.catch_up_times(records(spark, tables_dir), commits(spark, tables_dir))


CONSUMER_CATCH_UP_TIME_SQL = """
WITH c AS (SELECT DISTINCT * FROM cursor_commits),
r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
t AS (SELECT k.*, r."offset", (SELECT min(epoch_us(c.committed_at)) FROM c
                               WHERE c.group_id = k.group_id AND c.topic = k.topic AND c."partition" = k."partition"
                                 AND c.committed_offset > r."offset") - epoch_us(r."timestamp") AS us
      FROM (SELECT DISTINCT group_id, topic, "partition" FROM c) k LEFT JOIN r USING (topic, "partition"))
SELECT group_id, topic, "partition", count("offset") AS records, count(us) AS covered,
       quantile_disc(us, 0.5) AS p50_us, quantile_disc(us, 0.99) AS p99_us, max(us) AS max_us
FROM t GROUP BY ALL
"""


def consumer_reread_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records each consumer group read once, again after rewinds, or not yet."""
    return delivery.reread_counts(records(spark, tables_dir), commits(spark, tables_dir))


CONSUMER_REREAD_REPORT_SQL = """
WITH c AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                                 ORDER BY committed_at, commit_id) AS prev
           FROM (SELECT DISTINCT * FROM cursor_commits)),
r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
n AS (SELECT k.*, r."offset", (SELECT count(*) FROM c
                               WHERE c.group_id = k.group_id AND c.topic = k.topic AND c."partition" = k."partition"
                                 AND r."offset" < c.committed_offset AND (prev IS NULL OR r."offset" >= prev)) AS reads
      FROM (SELECT DISTINCT group_id, topic, "partition" FROM c) k LEFT JOIN r USING (topic, "partition"))
SELECT group_id, topic, "partition", count("offset") AS records,
       count("offset") FILTER (WHERE reads = 0) AS unread, count("offset") FILTER (WHERE reads = 1) AS read_once,
       count("offset") FILTER (WHERE reads > 1) AS reread,
       coalesce(max(reads) FILTER (WHERE "offset" IS NOT NULL), 0) AS most_reads
FROM n GROUP BY ALL
"""


def unread_expiry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When retention removes each group's first unread record, and how many unread records are already past it."""
    return delivery.unread_expiry(
        records(spark, tables_dir), commits(spark, tables_dir), read_table(spark, tables_dir, "topic_catalog")
    )


UNREAD_EXPIRY_REPORT_SQL = _CURRENT + """
, r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
u AS (SELECT g.group_id, r.*, committed_offset IS NULL OR "offset" >= committed_offset AS unread,
             CASE WHEN unread THEN "timestamp" + to_hours(retention_hours) END AS expiry
      FROM r JOIN (SELECT DISTINCT group_id, topic FROM cursor_commits) g USING (topic)
      LEFT JOIN cc ON cc.group_id = g.group_id AND cc.topic = r.topic AND cc."partition" = r."partition"
      LEFT JOIN topic_catalog c ON c.topic = r.topic)
SELECT group_id, topic, "partition", count(*) FILTER (WHERE unread) AS unread,
       min(expiry) AT TIME ZONE 'UTC' AS first_expiry,
       count(*) FILTER (WHERE expiry <= (SELECT max("timestamp") FROM topic_records)) AS expired
FROM u GROUP BY ALL
"""

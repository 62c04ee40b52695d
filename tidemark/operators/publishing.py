"""Publishing rows as new records of a topic.

A broker gives each appended record the next offset of its partition.  For
unkeyed messages a producer sticks to one partition per batch; here each
input task sticks to one topic partition, and offsets are assigned from
per-task row counts: a running sum of counts in task order gives each task
its first offset, and the row's position inside the task is added.  Only the
small per-task count table moves; the rows themselves are not shuffled.
Keyed messages go to ``pmod(hash(key), partitions)`` and are numbered the same
way per ``(task, partition)``.

The input must be deterministic (a file scan or a persisted DataFrame), as
offsets follow its partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.records import RECORD_COLUMNS

_ROW_BITS = 33


def publish(
    df: DataFrame,
    topic: str,
    partitions: int,
    value: Column,
    key: Column | None = None,
    timestamp: Column | None = None,
    first_offsets: DataFrame | None = None,
) -> DataFrame:
    """Records of ``topic`` for the rows of ``df``, in the six record columns.

    ``first_offsets`` (``partition, first_offset``) continues existing
    partitions; partitions without a row there start at 0.
    """
    task = F.spark_partition_id()
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    keyed = key is not None
    part = F.pmod(F.hash(key), F.lit(partitions)) if keyed else F.pmod(task, F.lit(partitions))
    staged = df.select(
        (key.cast("binary") if keyed else F.lit(None).cast("binary")).alias("key"),
        value.cast("binary").alias("value"),
        (timestamp if timestamp is not None else F.current_timestamp()).cast("timestamp").alias("timestamp"),
        task.alias("_task"),
        row_in_task.alias("_row"),
        part.cast("int").alias("partition"),
    )
    if keyed:
        # Several topic partitions per task: number rows per (task, partition).
        staged = staged.withColumn(
            "_row", F.row_number().over(Window.partitionBy("_task", "partition").orderBy("_row")) - 1
        )
    counts = staged.groupBy("_task", "partition").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "_task", "partition", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
    )
    if first_offsets is not None:
        starts = starts.join(first_offsets, "partition", "left").select(
            "_task", "partition", (F.col("_start") + F.coalesce("first_offset", F.lit(0))).alias("_start")
        )
    numbered = staged.join(starts, ["_task", "partition"])
    return numbered.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (F.col("_start") + F.col("_row")).cast("bigint").alias("offset"),
        "timestamp",
    ).select(*RECORD_COLUMNS)


def next_offsets(records: DataFrame, topic: str) -> DataFrame:
    """``partition, first_offset`` continuing a topic's existing records."""
    return (
        records.where(F.col("topic") == topic)
        .groupBy("partition")
        .agg((F.max("offset") + 1).alias("first_offset"))
    )


def publish_live(messages: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Write messages to a live topic in one batch; the broker assigns partitions and offsets.

    Takes ``value`` and, where they exist, ``key``, ``topic``, ``partition`` and
    ``headers``.  Without ``topic`` every row must name its own.  Delivery is at
    least once: a task that is repeated sends its messages again.
    """
    columns = [c for c in ("key", "value", "topic", "partition", "headers") if c in messages.columns]
    if topic is None and "topic" not in columns:
        raise ValueError("name a topic, or give the messages a topic column")
    rows = messages.select(*columns) if topic is None else messages.select(*(c for c in columns if c not in ("topic", "partition")))
    options = {"kafka.bootstrap.servers": bootstrap_servers} | ({"topic": topic} if topic else {})
    rows.write.format("kafka").options(**options).save()

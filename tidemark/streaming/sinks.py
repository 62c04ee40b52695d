"""Idempotent micro-batch writes for ``foreachBatch``.

Spark's file sink is exactly-once, but ``foreachBatch`` and most external
sinks are at-least-once: a micro-batch may be replayed after a failure.

* :func:`write_batch` stores one micro-batch's result under
  ``(_run, _batch)`` partitions and replaces them on replay.  The run id comes from the checkpoint path, so it
  is stable across restarts from one checkpoint.  Use it for final outputs
  (reports, cursor commits, update-mode results).
* :func:`append_new_records` appends only records whose key
  ``(topic, partition, offset)`` is not in the target yet.  The anti-join
  reads the target pruned to the batch's topic folders and offset ranges.
  Files are never rewritten, so a stream reading the target sees each
  record once, even when a micro-batch is replayed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import path_exists
from tidemark.sources.records import RECORD_KEY, RECORD_SCHEMA

RUN = "_run"
BATCH = "_batch"
#: Bytes of records that one task compares with each other, and what a record takes besides its key and value.
TASK_BYTES = 64 << 20
ROW_BYTES = 64


def run_id(checkpoint: str) -> str:
    """Stable id of a streaming run: the same checkpoint gives the same id."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]


def write_batch(df: DataFrame, path: str, run: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows under ``(partition_by..., _run, _batch)``, replacing a replay.

    Without ``partition_by`` a batch has one folder, which is written directly:
    for small batches that takes half the time of an overwrite by partition.
    """
    if not partition_by:
        df.write.mode("overwrite").parquet(f"{path}/{RUN}={run}/{BATCH}={int(batch_id)}")
        return
    (
        df.withColumn(RUN, F.lit(run)).withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, RUN, BATCH)
        .parquet(path)
    )


def batch_written(spark, path: str, run: str, batch_id: int) -> bool:
    """True when :func:`write_batch` has written this batch of the run before, without ``partition_by``."""
    return path_exists(spark, f"{path}/{RUN}={run}/{BATCH}={int(batch_id)}")


def _range_filter(bounds: list) -> Column:
    """Prune a target read to the batch's topics and offset ranges.

    One clause per topic (offsets bounded across its partitions), so the
    expression grows with topics, not partitions.
    """
    cond = F.lit(False)
    for row in bounds:
        cond = cond | ((F.col("topic") == row["topic"]) & F.col("offset").between(row["lo"], row["hi"]))
    return cond


def unseen_records(batch: DataFrame, target: str) -> DataFrame:
    """Records of ``batch`` (one row each; copies are exact) whose key is not in ``target`` yet.

    The bounds used for pruning are one small row per topic present in the
    batch.  A backfill comes as one large batch, so the number of tasks follows
    the bytes of the batch.  Rows are dealt by record key once, which serves
    both dropping copies and looking them up in ``target``.
    """
    spark = batch.sparkSession
    held = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in ("key", "value")), F.lit(ROW_BYTES))
    bounds = batch.groupBy("topic").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.sum(held).alias("bytes")
    ).collect()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(r["bytes"] for r in bounds) // TASK_BYTES + 1)
    fresh = batch.repartition(tasks, *RECORD_KEY).distinct()
    if not bounds or not path_exists(spark, target):
        return fresh
    seen = (
        spark.read.schema(RECORD_SCHEMA).parquet(target)
        .where(F.col("topic").isin(sorted({r["topic"] for r in bounds})))
        .where(_range_filter(bounds))
        .select(*RECORD_KEY)
    )
    return fresh.join(seen, RECORD_KEY, "left_anti")


def append_new_records(
    batch: DataFrame, target: str, partition_by: Sequence[str] = ("topic",), max_records_per_file: int | None = None
) -> None:
    """Append the records of a micro-batch that ``target`` does not hold yet."""
    writer = unseen_records(batch, target).write.mode("append").partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(target)


def read_batches(spark, path: str, schema: str) -> DataFrame:
    """Read a :func:`write_batch` output; ``schema`` lists its data columns.

    An explicit schema lets the read succeed before any batch wrote rows.
    """
    return spark.read.schema(f"{schema}, {RUN} string, {BATCH} bigint").parquet(path)


def newest_run(df: DataFrame) -> DataFrame:
    """Rows of the run that wrote last; ``df`` reads a :func:`write_batch` output.

    A run with a new checkpoint numbers its batches from 0 again, so batches of
    different runs must not be compared.
    """
    written = F.col("_metadata.file_modification_time")
    run = df.select(RUN, written.alias("_written")).agg(F.max_by(RUN, "_written").alias("run")).first()["run"]
    return df.where(F.col(RUN) == run) if run is not None else df


def latest_batch(df: DataFrame) -> DataFrame:
    """Rows of the newest batch of a complete-mode output table."""
    df = newest_run(df)
    newest = df.agg(F.max(BATCH).alias("m")).collect()[0]["m"]
    if newest is None:
        return df.limit(0).drop(RUN, BATCH)
    return df.where(F.col(BATCH) == newest).drop(RUN, BATCH)


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Final state of an update-mode output: the newest emitted row per key of the newest run."""
    df = newest_run(df)
    value_cols = [c for c in df.columns if c not in (*keys, RUN, BATCH)]
    newest = F.max_by(F.struct(*value_cols), F.col(BATCH))
    return df.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])

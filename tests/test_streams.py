"""Streaming jobs on small landed inputs: late data, restarts, exactly-once sinks."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from tidemark.streaming.sinks import read_batches


def _folder(spark) -> str:
    root = (spark.sparkContext.getCheckpointDir() or "").replace("file:", "")
    return tempfile.mkdtemp(prefix="stream-", dir=root if os.path.isdir(root) else None)


def _land(spark, folder, index, rows, schema, fmt="parquet"):
    path = f"{folder}/part={index:04d}"
    df = spark.createDataFrame(rows, schema).coalesce(1)
    df.write.format(fmt).save(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (1_000_000 + index, 1_000_000 + index))


LATE_TRACE = [
    [("12:01", "a"), ("12:35", "b")],
    [("12:02", "a")],
    [("12:03", "a"), ("12:21", "c")],
    [("12:36", "b")],
]


def _trace(spark):
    work = _folder(spark)
    for i, batch in enumerate(LATE_TRACE):
        rows = [(w, datetime(2026, 2, 2, int(t[:2]), int(t[3:]))) for t, w in batch]
        _land(spark, f"{work}/landing", i, rows, "value string, ts timestamp")
    return work


# A sensor line made up for these tests (with a surplus closing brace).
SENSOR = '{"sourceTime":1770112800000,"sourcePicoSeconds":5,"serverTime":1770112800400,"serverPicoSeconds":0,"statusCode":0,"statusCodeStr":"Good","value":87.25}}'


def _record(topic, partition, offset, value=b"v", key=None, minute=0):
    return (key, value, topic, partition, offset, datetime(2026, 2, 2, 0, minute))


RECORDS_A = [_record("/s:t", 0, 10), _record("/s:t", 0, 11), _record("/s:u", 1, 5, key=b"k")]
RECORDS_B = [_record("/s:t", 0, 11), _record("/s:t", 0, 12, value=None), _record("/s:u", 1, 5, key=b"k")]


def test_a_new_run_in_a_used_folder_returns_its_own_result(spark):
    from tidemark.streaming.sinks import latest_batch, latest_per_key, write_batch

    folder = f"{_trace(spark)}/runs"
    for run, batches in (("zz", [(1, "a"), (2, "b"), (3, "c")]), ("aa", [(9, "a")])):
        for batch_id, (n, key) in enumerate(batches):
            write_batch(spark.createDataFrame([(key, n)], "k string, n int"), folder, run, batch_id)
    assert [tuple(r) for r in latest_batch(spark.read.parquet(folder)).collect()] == [("a", 9)]
    assert [tuple(r) for r in latest_per_key(spark.read.parquet(folder), ["k"]).collect()] == [("a", 9)]


def test_a_repeated_batch_without_rows_replaces_the_rows_written_before(spark):
    from tidemark.streaming.sinks import write_batch

    folder = f"{_folder(spark)}/out"
    rows = spark.createDataFrame([(1,), (2,)], "n int")
    for batch in (rows, rows.where("n > 2")):
        write_batch(batch, folder, "r", 0)
    assert read_batches(spark, folder, "n int").count() == 0


def test_a_large_batch_is_compared_with_the_archive_in_more_tasks(spark):
    from tidemark.streaming.sinks import unseen_records

    work, partitions = _folder(spark), spark.conf.get("spark.sql.shuffle.partitions")
    # 100 records of one megabyte each, made up for this test; every record comes twice.
    spark.range(200).selectExpr(
        "cast(null as binary) key", "encode(repeat('x', 1000000), 'UTF-8') value", "'/s:t' topic", "0 partition",
        "id div 2 offset", "timestamp'2026-02-02 10:00:00' timestamp",
    ).write.parquet(f"{work}/batch")
    batch = spark.read.parquet(f"{work}/batch")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        batch.where("offset < 3").distinct().write.partitionBy("topic").parquet(f"{work}/archive")
        fresh = unseen_records(batch, f"{work}/archive").select("offset")
        assert fresh.rdd.getNumPartitions() >= 3
        assert sorted(r["offset"] for r in fresh.collect()) == list(range(3, 100))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)

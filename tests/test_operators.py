"""Smaller operators: subscriptions, partition profiles, log stamping, readers, producers."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from tidemark.operators import hostlogs, tables, topics
from tidemark.sources import files
from tidemark.sources.records import RECORD_SCHEMA, assigned, in_topics, resolve_topic_name, topic_matches
from tidemark.streaming import producers


def _records(spark):
    rows = [
        (None, b"v", "/s:test", 0, 1, datetime(2026, 2, 2)),
        (None, b"v", "/s:test1", 1, 2, datetime(2026, 2, 2)),
        (None, b"v", "/s:mytest", 0, 3, datetime(2026, 2, 2)),
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_subscriptions(spark):
    recs = _records(spark)
    assert sorted(r.topic for r in recs.where(topic_matches("/s:test.*")).collect()) == ["/s:test", "/s:test1"]
    assert [r.offset for r in recs.where(in_topics(["/s:mytest"])).collect()] == [3]
    assert [r.offset for r in recs.where(assigned([("/s:test1", 1), ("/s:test", 9)])).collect()] == [2]
    assert resolve_topic_name("test", "/s") == "/s:test" and resolve_topic_name("/x:y", "/s") == "/x:y"


def test_partition_profile_counts_rows_per_partition(spark):
    df = spark.createDataFrame([(i,) for i in list(range(1, 10)) * 2], "value int")
    profile = tables.partition_profile(df.repartition(3))
    assert sum(r.rows for r in profile.collect()) == 18


def test_normalize_lines_squeezes_and_stamps(spark):
    df = spark.createDataFrame([("sda   1.0    2 ", datetime(2026, 2, 2, 1, 2, 3))], "line string, ts timestamp")
    assert hostlogs.normalize_lines(df, "ts").first().line == "2026-02-02 01:02:03 sda 1.0 2 "


def test_json_readers_share_a_sample_schema(spark):
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "sample.json")
    with open(path, "w") as fh:
        fh.write(json.dumps({"statusCode": 2147483648, "value": 1.5}) + "\n")
    schema = files.infer_json_schema(spark, path)
    assert dict((f.name, f.dataType.simpleString()) for f in schema.fields)["statusCode"] == "bigint"
    assert files.read_json_lines(spark, path, schema).first().statusCode == 2147483648


def test_heartbeat_stream_emits_json_ticks(spark):
    stream = producers.heartbeat_stream(spark, "probe-a", rows_per_second=5)
    query = stream.writeStream.format("memory").queryName("ticks_test").start()
    try:
        query.processAllAvailable()
        import time

        deadline = time.time() + 30
        while spark.table("ticks_test").count() == 0 and time.time() < deadline:
            time.sleep(0.5)
            query.processAllAvailable()
    finally:
        query.stop()
    row = spark.table("ticks_test").select(F.col("value").cast("string").alias("v"), "key").first()
    doc = json.loads(row.v)
    assert row.key is None and doc["contents"] == "tick" and doc["source"] == "probe-a" and isinstance(doc["time"], int)


def test_publish_numbers_each_partition_from_its_first_offset(spark):
    from tidemark.operators.publishing import publish

    df = spark.createDataFrame([(f"m{i}", f"k{i % 4}") for i in range(50)], "v string, k string").repartition(5)
    df = df.persist()
    for keyed in (False, True):
        first = spark.createDataFrame([(1, 100)], "partition int, first_offset bigint")
        out = publish(df, "/t:x", 3, F.col("v"), key=F.col("k") if keyed else None, first_offsets=first).collect()
        assert sorted(r.value.decode() for r in out) == sorted(f"m{i}" for i in range(50))
        by_partition = {}
        for r in out:
            by_partition.setdefault(r.partition, []).append(r.offset)
        for p, offsets_ in by_partition.items():
            start = 100 if p == 1 else 0
            assert sorted(offsets_) == list(range(start, start + len(offsets_)))


def test_retention_overdue_counts_records_past_the_horizon(spark):
    from tidemark.operators.topics import retention_overdue

    recs = spark.createDataFrame(
        [
            (None, b"abc", "/s:a", 0, 1, datetime(2026, 2, 1, 0)),  # 48 h before the newest: overdue at 24 h
            (None, b"abc", "/s:a", 0, 1, datetime(2026, 2, 1, 0)),  # an archived copy counts once
            (None, b"de", "/s:a", 0, 2, datetime(2026, 2, 2, 1)),
            (b"k", b"x", "/s:a", 1, 7, datetime(2026, 2, 3, 0)),
            (None, b"v", "/s:b", 0, 1, datetime(2020, 1, 1)),  # unlimited retention
            (None, b"v", "/s:b", 0, 2, datetime(2026, 2, 3)),
        ],
        RECORD_SCHEMA,
    )
    catalog = spark.createDataFrame(
        [("/s:a", 2, 24), ("/s:b", 1, None)], "topic string, partitions int, retention_hours int"
    )
    got = {r.topic: r for r in retention_overdue(recs, catalog).collect()}
    assert (got["/s:a"].records, got["/s:a"].overdue_records, got["/s:a"].overdue_bytes) == (3, 1, 3)
    assert got["/s:a"].oldest_overdue == datetime(2026, 2, 1, 0)
    assert (got["/s:b"].records, got["/s:b"].overdue_records, got["/s:b"].overdue_bytes) == (2, 0, 0)


def test_replica_differences_obey_their_laws(spark):
    t0 = datetime(2026, 2, 2)
    source = [(None, b"v", "/s:a", 0, 1, t0), (b"", b"v", "/s:a", 0, 2, t0), (b"k", b"v", "/s:a", 0, 3, t0)]
    replica = [(None, b"v", "/s:b", 0, 1, t0), (None, b"v", "/s:b", 0, 2, t0), (b"k", b"v", "/s:b", 1, 3, t0)]
    records = spark.createDataFrame(source + replica + replica[:1], RECORD_SCHEMA)
    found = {tuple(r) for r in topics.replica_differences(records, "/s:a", "/s:b").collect()}
    assert found == {(0, 2, "changed"), (0, 3, "missing"), (1, 3, "extra")}
    swapped = {tuple(r) for r in topics.replica_differences(records, "/s:b", "/s:a").collect()}
    assert swapped == {(0, 2, "changed"), (0, 3, "extra"), (1, 3, "missing")}
    assert topics.replica_differences(records, "/s:a", "/s:none").count() == 3


def _telemetry(*payloads):
    return [(b"v", p.encode(), "/srv/fleet:telemetry", 0, i, datetime(2026, 2, 2)) for i, p in enumerate(payloads)]


def test_an_empty_key_is_a_key(spark):
    rows = [(key, b"v", "/s:t", 0, i, datetime(2026, 2, 2)) for i, key in enumerate([b"", b"", None])]
    found = topics.approx_distinct_keys(spark.createDataFrame(rows, RECORD_SCHEMA)).first()
    assert (found["records"], found["distinct_keys"]) == (3, 1.0)
    none = topics.approx_distinct_keys(spark.createDataFrame(rows[2:], RECORD_SCHEMA)).first()
    assert none["distinct_keys"] == 0.0

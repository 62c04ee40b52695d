"""Small hand-made inputs: JSON documents, chat messages, sensor readings, typed rows."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tidemark.functions.json import json_object, json_string
from tidemark.sources.records import RECORD_SCHEMA


# Sensor readings made up for this test.
SENSOR_LINES = [
    '{"sourceTime":1770026400000,"sourcePicoSeconds":7,"serverTime":1770026400250,"serverPicoSeconds":0,'
    '"statusCode":0,"statusCodeStr":"Good","value":62.5}}',
    '{"sourceTime":1770026405000,"sourcePicoSeconds":0,"serverTime":1770026405125,"serverPicoSeconds":3,'
    '"statusCode":0,"statusCodeStr":"Good","value":-4.0}}',
    '{"sourceTime":1770026410000,"sourcePicoSeconds":0,"serverTime":1770026411000,"serverPicoSeconds":0,'
    '"statusCode":0,"statusCodeStr":"Good","value":0.03125}}',
]


def test_nested_document_fields(spark):
    doc = spark.createDataFrame([('{"address": {"city": "norwick", "Pin": 10482}}',)], "t string").select(
        json_object(F.col("t")).alias("d")
    )
    row = doc.select(json_string(F.col("d"), "$.address.city").alias("city"), json_string(F.col("d"), "$.address.pin").alias("pin")).first()
    assert row.city == "norwick" and row.pin is None  # paths are case-sensitive


def test_hourly_reports_use_utc_hours_in_any_session_zone(spark):
    from tidemark.operators.topics import hourly_throughput

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        stamp = datetime(2026, 2, 2, 10, 45, tzinfo=timezone.utc)
        recs = spark.createDataFrame([(None, b"v", "/s:t", 0, 1, stamp)], RECORD_SCHEMA)
        hour = hourly_throughput(recs).select(F.unix_seconds("hour").alias("s")).first().s
        assert hour == int(datetime(2026, 2, 2, 10, tzinfo=timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)

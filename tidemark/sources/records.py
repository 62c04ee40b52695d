"""Topic records: the six-column record shape of a Kafka-style source.

``key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
timestamp TIMESTAMP``.  The same operators work on a live topic read through
Spark's Kafka source and on a *record archive* -- records landed as Parquet,
ideally partitioned by ``topic`` so that topic filters prune folders.

An archive may hold redelivered copies of a record; a record is identified
by ``(topic, partition, offset)``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_KEY = ["topic", "partition", "offset"]
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a record archive (a Parquet file or folder) as a batch."""
    return spark.read.parquet(path)


def record_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a record archive folder as a stream of newly landed files.

    ``path`` may also name one Parquet file, which is then streamed through
    a filter on its folder.  File sources cap a micro-batch by files, not by
    records; land files of bounded size to bound the records per trigger.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    folder = path
    if path.endswith(".parquet") and not os.path.isdir(path):
        folder, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _topic_folders(spark: SparkSession, archive: str) -> dict[str, str]:
    """Topic name to folder path for the ``topic=...`` folders of an archive."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(archive)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = {}
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("topic="):
                folders[unquote(name[len("topic="):])] = status.getPath().toString()
    return folders


def archive_topic_stream(
    spark: SparkSession, archive: str, topics: Iterable[str], max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream only the given topics' folders of a topic-partitioned archive.

    All folders are one file source, so ``max_files_per_trigger`` limits a
    micro-batch whatever the number of topics.  Topics must already have a
    folder.
    """
    folders = _topic_folders(spark, archive)
    missing = [t for t in topics if t not in folders]
    if missing:
        raise FileNotFoundError(f"no archive folder for topics {missing}")
    names = [re.sub(r"([\\{}\[\]*?,])", r"\\\1", folders[t].rstrip("/").rsplit("/", 1)[1]) for t in topics]
    reader = spark.readStream.schema(RECORD_SCHEMA).option("basePath", archive)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{archive}/{{{','.join(names)}}}").select(*RECORD_COLUMNS)


def live_topic_options(
    bootstrap_servers: str,
    topics: Iterable[str] | None = None,
    pattern: str | None = None,
    partitions: Iterable[tuple[str, int]] | None = None,
    starting_offsets: str | dict[tuple[str, int], int] = "earliest",
) -> dict[str, str]:
    """Options of Spark's Kafka source for one subscription: a topic list, a name pattern or assigned partitions.

    ``starting_offsets`` is ``"earliest"``, ``"latest"`` or the next offset to
    read per (topic, partition), as a cursor table holds them; partitions that
    are not named there start at their earliest record.
    """
    chosen = {"subscribe": topics, "subscribePattern": pattern, "assign": partitions}
    if sum(value is not None for value in chosen.values()) != 1:
        raise ValueError("name either topics, a pattern or partitions")

    def by_topic(pairs: Iterable[tuple[tuple[str, int], int]]) -> dict[str, dict[str, int]]:
        out: dict[str, dict[str, int]] = {}
        for (topic, partition), value in pairs:
            out.setdefault(topic, {})[str(partition)] = value
        return out

    options = {"kafka.bootstrap.servers": bootstrap_servers}
    if topics is not None:
        options["subscribe"] = ",".join(topics)
    elif pattern is not None:
        options["subscribePattern"] = pattern
    else:
        partitions = list(partitions or [])
        assigned_to = by_topic(((p, 0) for p in partitions))
        options["assign"] = json.dumps({topic: sorted(map(int, numbers)) for topic, numbers in assigned_to.items()})
        if isinstance(starting_offsets, dict):
            # The source wants an offset for every assigned partition; -2 stands for the earliest.
            starting_offsets = {p: -2 for p in partitions} | starting_offsets
    if isinstance(starting_offsets, dict):
        starting_offsets = json.dumps(by_topic(starting_offsets.items()))
    return options | {"startingOffsets": starting_offsets}


def live_records(spark: SparkSession, bootstrap_servers: str, **subscription) -> DataFrame:
    """Everything a live topic holds now, as one batch with the six record columns.

    ``subscription`` is that of :func:`live_topic_options`.  Needs the Kafka
    connector on the class path, like the other functions on live topics.
    """
    options = live_topic_options(bootstrap_servers, **subscription)
    return spark.read.format("kafka").options(**options).load().select(*RECORD_COLUMNS)


def kafka_record_stream(
    spark: SparkSession, bootstrap_servers: str, max_offsets_per_trigger: int | None = None, **subscription
) -> DataFrame:
    """Follow a live topic list, pattern or assigned partitions as a stream with the six record columns."""
    options = live_topic_options(bootstrap_servers, **subscription)
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**options).load().select(*RECORD_COLUMNS)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: archived exact copies share ``(topic, partition, offset)``.

    Copies are exact, so rows equal in the record key are equal in every
    column and a plain ``distinct`` of the projected columns keeps one row
    per record.  Unlike ``dropDuplicates`` on a key subset (``first()`` of
    string and binary columns, planned as a sort-based aggregate), it runs
    as a hash aggregate with a map-side step that drops copies before the
    shuffle.  Project the needed columns, key included, before calling it.
    """
    missing = [c for c in RECORD_KEY if c not in records.columns]
    if missing:
        raise ValueError(f"record key columns missing from projection: {missing}")
    return records.distinct()


def in_topics(topics: Iterable[str]) -> Column:
    """Filter for an explicit list of topic names (a subscription)."""
    return F.col("topic").isin(list(topics))


def topic_matches(pattern: str) -> Column:
    """Whole-name, case-sensitive regular-expression match on the topic.

    ``rlike`` matches substrings, so the pattern is anchored.
    """
    return F.col("topic").rlike(f"^(?:{pattern})$")


def topic_has_prefix(prefix: str) -> Column:
    """Filter for topics whose name starts with ``prefix`` (for example one stream)."""
    return F.col("topic").startswith(prefix)


def resolve_topic_name(name: str, default_stream: str) -> str:
    """Scope a bare topic name to the default stream; ``stream:topic`` stands as given."""
    return name if ":" in name else f"{default_stream}:{name}"


def assigned(partitions: Iterable[tuple[str, int]]) -> Column:
    """Filter for explicitly assigned ``(topic, partition)`` pairs."""
    cond = F.lit(False)
    for topic, partition in partitions:
        cond = cond | ((F.col("topic") == topic) & (F.col("partition") == partition))
    return cond

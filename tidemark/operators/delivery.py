"""How soon consumer groups get to the records of a topic, and how often they read them.

Commits and records meet only in offset order: a group's commits become a few
steps along the offsets of a partition, and records are counted or looked up
between the steps.  No commit is ever paired with the records it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.percentiles import exact_percentiles
from tidemark.operators.sequence import (
    day_bucket,
    offset_bucket,
    with_latest,
    with_previous,
    with_prior_max,
    with_running_count,
)
from tidemark.sources.cursors import CURSOR_KEY, current_cursors, distinct_commits
from tidemark.sources.records import RECORD_KEY, distinct_records

PART = ["topic", "partition"]

#: Where the first commit of a group begins to cover a partition: before every offset.
FIRST = -(1 << 63)


def first_covers(commits: DataFrame) -> DataFrame:
    """The offsets that each commit is the first of its group to cover.

    A commit covers what lies below it, so it is the first to cover the offsets
    from the greatest earlier commit (``offset``, inclusive) up to its own
    (``until``, exclusive).  Commits at or below an earlier one give no row.
    """
    ordered = with_prior_max(
        distinct_commits(commits), CURSOR_KEY, ["committed_at", "commit_id"], day_bucket("committed_at"), "committed_offset"
    )
    start = F.coalesce("prior_max", F.lit(FIRST))
    return ordered.where(F.col("committed_offset") > start).select(
        *CURSOR_KEY, start.alias("offset"), F.col("committed_offset").alias("until"), "committed_at"
    )


def catch_up_times(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and partition, the time from a record's timestamp to the first commit that covers it.

    Returns ``records``, ``covered``, ``p50_us``, ``p99_us`` and ``max_us``,
    all times in microseconds.  Later rewinds do not count, and a record whose
    timestamp is after the commit has a negative time.  A group that committed
    to a partition without records has zeros and nulls.
    """
    stored = distinct_records(records.select(*RECORD_KEY, "timestamp"))
    groups = commits.select(*CURSOR_KEY).distinct()
    steps = first_covers(commits).select(*CURSOR_KEY, "offset", F.struct("until", "committed_at").alias("step"))
    stacked = stored.join(groups, PART).withColumn("is_record", F.lit(1)).unionByName(
        steps.withColumn("is_record", F.lit(0)), allowMissingColumns=True
    )
    placed = with_latest(stacked, CURSOR_KEY, ["offset", "is_record"], offset_bucket(), "step").where("is_record = 1")
    waited = F.unix_micros("latest.committed_at") - F.unix_micros("timestamp")
    times = placed.select(*CURSOR_KEY, F.when(F.col("offset") < F.col("latest.until"), waited).alias("waited"))
    totals = times.groupBy(*CURSOR_KEY).agg(
        F.count("*").alias("records"), F.count("waited").alias("covered"), F.max("waited").alias("max_us")
    )
    return (
        groups.join(totals, CURSOR_KEY, "left").join(exact_percentiles(times, CURSOR_KEY, "waited", [50, 99]), CURSOR_KEY, "left")
        .select(
            *CURSOR_KEY, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "covered")),
            F.col("p50").alias("p50_us"), F.col("p99").alias("p99_us"), "max_us",
        )
    )


def read_intervals(commits: DataFrame) -> DataFrame:
    """The offsets that a group read for each commit: from the previous commit up to this one.

    After a rewind the group goes on from the lower offset and reads again; the
    rewinding commit itself reads nothing.
    """
    ordered = with_previous(
        distinct_commits(commits), CURSOR_KEY, ["committed_at", "commit_id"], day_bucket("committed_at"), ["committed_offset"]
    )
    start = F.coalesce("prev_committed_offset", F.lit(FIRST))
    return ordered.where(F.col("committed_offset") > start).select(
        *CURSOR_KEY, start.alias("start"), F.col("committed_offset").alias("until")
    )


def reread_counts(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and partition, how many records were read never, once or more often.

    Returns ``records``, ``unread``, ``read_once``, ``reread`` and
    ``most_reads``.  Every read interval adds one reader at its start and takes
    it away at its end, so between two such borders all records were read
    equally often.  How many lie between them follows from the number of
    records below each border, which one pass over a partition gives for the
    borders of all groups.
    """
    stored = distinct_records(records.select(*RECORD_KEY))
    intervals = read_intervals(commits)
    borders = (
        intervals.select(*CURSOR_KEY, F.col("start").alias("offset"), F.lit(1).alias("readers"))
        .union(intervals.select(*CURSOR_KEY, "until", F.lit(-1)))
        .groupBy(*CURSOR_KEY, "offset").agg(F.sum("readers").alias("change"))
    )
    places = borders.select(*PART, "offset").distinct().withColumn("is_record", F.lit(0))
    below = with_running_count(
        stored.withColumn("is_record", F.lit(1)).unionByName(places), PART, ["offset", "is_record"], offset_bucket(),
        "is_record", "below",
    ).where("is_record = 0").select(*PART, "offset", "below")
    readers = with_running_count(borders, CURSOR_KEY, ["offset"], offset_bucket(), "change", "readers_before")
    stretches = with_previous(
        readers.join(below, [*PART, "offset"]), CURSOR_KEY, ["offset"], offset_bucket(), ["below"]
    ).select(*CURSOR_KEY, F.col("readers_before").alias("reads"), (F.col("below") - F.col("prev_below")).alias("n"))
    read = stretches.where("n > 0 and reads > 0").groupBy(*CURSOR_KEY).agg(
        F.sum(F.when(F.col("reads") == 1, F.col("n"))).alias("read_once"),
        F.sum(F.when(F.col("reads") > 1, F.col("n"))).alias("reread"),
        F.max("reads").alias("most_reads"),
    )
    totals = stored.groupBy(*PART).agg(F.count("*").alias("records"))
    joined = commits.select(*CURSOR_KEY).distinct().join(totals, PART, "left").join(read, CURSOR_KEY, "left")
    filled = joined.na.fill(0, ["records", "read_once", "reread", "most_reads"])
    return filled.select(
        *CURSOR_KEY, "records", (F.col("records") - F.col("read_once") - F.col("reread")).alias("unread"),
        "read_once", "reread", "most_reads",
    )


def unread_expiry(records: DataFrame, commits: DataFrame, catalog: DataFrame) -> DataFrame:
    """When retention removes what consumer groups have not read yet.

    One row per group, topic on which it has committed, and partition of that
    topic with records: ``unread`` records at or after the group's cursor (all
    without one), ``first_expiry`` of the earliest of them to go, and
    ``expired``, those that retention has already reached at the time of the
    newest record.  Topics without a retention keep their records for ever.

    Groups and retentions are joined to the records before they are counted, so
    only counts travel.
    """
    stored = distinct_records(records.select(*RECORD_KEY, "timestamp"))
    limits = catalog.select("topic", F.make_dt_interval(hours=F.col("retention_hours")).alias("kept_for"))
    followers = commits.select("group_id", "topic").distinct()
    cursors = current_cursors(commits).select(*CURSOR_KEY, "committed_offset")
    now = records.agg(F.max("timestamp")).first()[0]
    rows = stored.join(followers, "topic").join(cursors, CURSOR_KEY, "left").join(limits, "topic", "left")
    is_unread = F.coalesce(F.col("offset") >= F.col("committed_offset"), F.lit(True))
    expiry = F.when(is_unread, F.col("timestamp") + F.col("kept_for"))
    return rows.groupBy(*CURSOR_KEY).agg(
        F.count_if(is_unread).alias("unread"), F.min(expiry).alias("first_expiry"),
        F.count_if(expiry <= F.lit(now)).alias("expired"),
    )

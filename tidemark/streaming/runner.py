"""Starting, draining and following streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, spark=None, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets its number of state partitions.

    Stateful operators keep the shuffle partition count of their first run
    in the checkpoint, so the value only matters when a checkpoint is new.
    The session setting is changed just for the start and restored.
    """
    if not state_partitions or spark is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def drain(writer: DataStreamWriter, spark=None, state_partitions: int | None = None) -> StreamingQuery:
    """Process everything available now -- respecting rate limits -- and stop.

    Restarting the same writer on the same checkpoint later picks up only
    what arrived since.
    """
    query = start(writer.trigger(availableNow=True), spark, state_partitions)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def follow(writer: DataStreamWriter, interval: str) -> StreamingQuery:
    """Start a query that triggers every ``interval`` until stopped."""
    return writer.trigger(processingTime=interval).start()


def catch_up_and_stop(query: StreamingQuery) -> None:
    """Wait until a running query has processed all available input, then stop it."""
    query.processAllAvailable()
    query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")

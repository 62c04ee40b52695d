"""Message producers and print sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def heartbeat_stream(spark: SparkSession, source: str, rows_per_second: int = 1) -> DataFrame:
    """Timestamped messages at a fixed rate: ``{"contents","time","source"}`` values.

    Built on Spark's ``rate`` source; the value is JSON text as bytes, the
    key null, as a timer-driven producer sends them.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    payload = F.to_json(
        F.struct(F.lit("tick").alias("contents"), F.unix_millis("timestamp").alias("time"), F.lit(source).alias("source"))
    )
    return ticks.select(F.lit(None).cast("binary").alias("key"), payload.cast("binary").alias("value"), "timestamp")


def print_batches(df: DataFrame, mode: str = "append", truncate: bool = False, interval: str | None = None):
    """Print each micro-batch's result to standard output (console sink)."""
    writer = df.writeStream.format("console").outputMode(mode).option("truncate", str(truncate).lower())
    if interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()

"""Batch ETL steps: text to Parquet, repeated appends, table overwrite, rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_new_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet to a folder that must not exist; fail without writing if it does."""
    df.write.mode("errorifexists").parquet(path)


def write_new_text(lines: DataFrame, path: str) -> None:
    """Write one string column as text files to a new folder; fail if it exists."""
    lines.write.mode("errorifexists").text(path)


def append_parquet(df: DataFrame, path: str, times: int = 1) -> None:
    """Append ``df`` to a Parquet folder ``times`` times, keeping every duplicate.

    Each append is its own write job and commit, as repeated loads are.
    """
    for _ in range(times):
        df.write.mode("append").parquet(path)


def overwrite_table_from_sql(spark: SparkSession, query: str, table: str) -> None:
    """Replace all rows of an existing catalog table with a query result.

    ``insertInto`` matches columns by position, not by name, and keeps the
    table's own format and location.
    """
    spark.sql(query).write.mode("overwrite").insertInto(table)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition of a DataFrame, by partition id."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))


def rebalance_report(spark: SparkSession, df: DataFrame, partitions: int) -> DataFrame:
    """Partition and row counts of ``df`` before and after ``repartition(partitions)``.

    Partition counts come from the physical plans (no data moves for
    them); row counts are actions, the second one running the shuffle.
    """
    rebalanced = df.repartition(partitions)
    before = (int(df.rdd.getNumPartitions()), int(df.count()))
    after = (int(rebalanced.rdd.getNumPartitions()), int(rebalanced.count()))
    return spark.createDataFrame(
        [("before", *before), ("after", *after)], "stage string, partitions int, rows bigint"
    )

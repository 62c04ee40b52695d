"""Tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of ``<name>.parquet`` inside a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a table folder; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))

"""Readers for raw text and JSON-lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of the text files under ``path``."""
    if not path:
        raise ValueError("a text path is required")
    return spark.read.text(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines with a given schema, or one inferred from the files."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def infer_json_schema(spark: SparkSession, sample_path: str) -> StructType:
    """Schema inferred once from a sample file, for reuse by a stream over a directory."""
    return spark.read.json(sample_path).schema

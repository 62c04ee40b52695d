"""Turn raw documents into a training mixture.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns the mixed texts.  Between
stages the documents are written as Parquet, so a lost executor costs the work
of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import benchmark_leaks
from tidemark.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from tidemark.llm.mixing import mix_sources, mixed_texts
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.personal_data import personal_data, sanitized
from tidemark.llm.tables import Workspace


def keep_texts_with_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label documents without a language with the one of their text; drop null texts and texts without a letter.

    If no document has a label, no language can be learned and all stay without
    one.  Rows that repeat an id are judged each; an empty table stays empty.
    """
    packed = docs.select("text", F.struct(docs.columns).alias("doc"))
    found = F.nullif(F.col("lang_pred"), F.lit(UNDETERMINED))
    kept = identify_languages(packed, learn_languages(docs)).where(found.isNotNull() | F.col("text").rlike(r"\p{L}"))
    label = F.coalesce("doc.lang", found)
    return kept.select(*(label.alias(c) if c == "lang" else F.col(f"doc.{c}").alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id are judged each by its own text; of those that
    repeat the text too, one stays.  Rows with a null id are all kept.
    """
    row, space = ["doc_id", "text_hash"], Workspace(docs, "duplicates")
    judged = near_duplicates(docs).where("doc_id is not null").groupBy(*row).agg(F.min("kept").alias("kept"), F.count("*").alias("n"))
    leave = space.save(judged.where("not kept or n > 1").select(*row, "kept"))
    packed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct(docs.columns).alias("doc"))
    kept = packed.join(leave.select(*row), row, "left_anti")
    repeated = leave.where("kept").select(*row)
    if not repeated.isEmpty():
        kept = kept.union(packed.join(repeated, row, "left_semi").dropDuplicates(row))
    return kept.select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Rows that repeat an id are judged each by its own text.  Null and empty
    texts hold no item; an empty benchmark or table changes nothing.
    """
    row = F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text")).alias("row")
    leaks = benchmark_leaks(docs.select(row.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaking = Workspace(docs, "leaks").save(leaks.select(F.col("doc_id").alias("row")).distinct())
    return docs.select(row, F.struct(docs.columns).alias("doc")).join(leaking, "row", "left_anti").select("doc.*")


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that disclose it, by their kind in brackets.

    Null and empty texts stay as they are, repeated rows are treated alike, and
    an empty table stays empty.
    """
    found = personal_data(docs.select("doc_id", "text", F.struct(docs.columns).alias("doc")))
    clean = sanitized(F.col("text"), F.col("spans"))
    return found.select(*(clean.alias(c) if c == "text" else F.col(f"doc.{c}").alias(c) for c in docs.columns))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources weighing 1, 2, 3, 1, 2, 3 and so on: (shard, doc_id, source, text) in shuffled order.

    Texts without words have no size and are never drawn; a null source is one
    of its own, repeated rows are drawn each, and an empty table gives no texts.
    """
    return mixed_texts(mix_sources(docs, (F.col("number") - 1) % 3 + 1))


STAGES = [
    ("language", keep_texts_with_a_language),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", remove_personal_data),
    ("mixture", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    space = Workspace(docs, "pipeline")
    for _, stage in STAGES:
        docs = space.save(stage(spark, docs, sf_dir))
    return docs

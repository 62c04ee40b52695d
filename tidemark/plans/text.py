"""Jobs over text lines (``timed_lines.value``): word counts, Parquet copies, rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import tables as etl
from tidemark.operators import words
from tidemark.session import work_dir
from tidemark.sources.tables import read_table

LINES = "timed_lines"

# Tokens of the JVM single-space split: trailing empty tokens dropped.
_TOKENS = """
WITH t AS (
  SELECT line_id, ts, file_time, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []
                              ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM timed_lines
)
"""


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``value`` column of the timed text lines of a table folder."""
    return read_table(spark, tables_dir, LINES).select("value")


def word_count_text(spark: SparkSession, source: DataFrame, out_path: str) -> DataFrame:
    """Count words of ``source.value`` and write ``(word,count)`` lines to a new folder.

    Fails without writing when the folder exists.  Returns the written
    lines parsed back into ``word, count, line``.
    """
    counts = words.pair_lines(words.word_counts(source))
    etl.write_new_text(counts.select("line"), out_path)
    back = spark.read.option("lineSep", "\n").text(out_path).withColumnRenamed("value", "line")
    parsed = F.regexp_extract("line", r"(?s)^\((.*),(\d+)\)$", 1)
    return back.select(
        parsed.alias("word"), F.regexp_extract("line", r"(?s),(\d+)\)$", 1).cast("bigint").alias("count"), "line"
    )


def word_count_to_text_files(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Case-sensitive word counts over all text lines, written as ``(word,count)`` text."""
    return word_count_text(spark, lines(spark, tables_dir), out_path or work_dir(spark, "word-count"))


WORD_COUNT_TO_TEXT_FILES_SQL = _TOKENS + """
SELECT word, count(*) AS count, '(' || word || ',' || count(*) || ')' AS line FROM t GROUP BY word
"""


def text_lines_to_parquet(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Copy raw text lines to a new Parquet folder of one string column; read it back."""
    out = out_path or work_dir(spark, "lines-parquet")
    etl.write_new_parquet(lines(spark, tables_dir), out)
    return spark.read.parquet(out)


TEXT_LINES_TO_PARQUET_SQL = "SELECT value FROM timed_lines"


def repeated_parquet_append(spark: SparkSession, tables_dir: str, out_path: str | None = None, times: int = 10) -> DataFrame:
    """Append the same lines to one Parquet folder ten times; read the folder back."""
    out = out_path or work_dir(spark, "lines-appended")
    etl.append_parquet(lines(spark, tables_dir), out, times)
    return spark.read.parquet(out)


REPEATED_PARQUET_APPEND_SQL = "SELECT value FROM timed_lines, range(10)"


def rebalance_partition_report(spark: SparkSession, tables_dir: str, partitions: int = 30) -> DataFrame:
    """Row and partition counts of the text lines before and after rebalancing to 30."""
    return etl.rebalance_report(spark, lines(spark, tables_dir), partitions)


def tumbling_window_word_counts(spark: SparkSession, tables_dir: str, duration: str = "15 minutes") -> DataFrame:
    """Word counts per fixed 15-minute event-time window over all timed lines."""
    timed = read_table(spark, tables_dir, LINES).where(F.col("ts").isNotNull()).select("ts", "value")
    return words.flatten_window(words.windowed_word_counts(timed, "ts", duration), with_end=False)


TUMBLING_WINDOW_WORD_COUNTS_SQL = _TOKENS + """
SELECT time_bucket(INTERVAL 15 MINUTE, ts AT TIME ZONE 'UTC') AS window_start, word, count(*) AS count
FROM t WHERE ts IS NOT NULL GROUP BY ALL
"""


def sliding_word_counts_by_arrival(
    spark: SparkSession, tables_dir: str, duration: str = "10 minutes", slide: str = "5 minutes"
) -> DataFrame:
    """Word counts per sliding window of arrival time (``file_time``), as one batch.

    The batch twin of the streaming sliding-window count: each token counts
    in every window that contains its line's arrival time.
    """
    timed = read_table(spark, tables_dir, LINES).select("file_time", "value")
    counts = words.windowed_word_counts(timed, "file_time", duration, slide)
    return words.flatten_window(counts).orderBy("window_start")


SLIDING_WORD_COUNTS_BY_ARRIVAL_SQL = _TOKENS + """
, w AS (SELECT time_bucket(INTERVAL 5 MINUTE, file_time AT TIME ZONE 'UTC') - k * INTERVAL 5 MINUTE AS ws, word
        FROM t, range(2) r(k))
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, word, count(*) AS count FROM w GROUP BY ALL
"""

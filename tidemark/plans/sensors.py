"""Jobs over JSON sensor lines landed as files (``sensor_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import sensors as ops
from tidemark.session import work_dir
from tidemark.sources.tables import read_table

LINES = "sensor_lines"

# One JSON object, optionally followed by one surplus '}'.
_PARSED = """
WITH p AS (
  SELECT *, CASE
      WHEN NOT regexp_matches(line, '^[ \\t\\n\\r]*\\{') THEN NULL
      WHEN json_valid(line) THEN CAST(line AS JSON)
      WHEN regexp_matches(line, '\\}[ \\t\\n\\r]*$') AND json_valid(regexp_replace(line, '\\}[ \\t\\n\\r]*$', ''))
        THEN CAST(regexp_replace(line, '\\}[ \\t\\n\\r]*$', '') AS JSON)
    END AS doc
  FROM sensor_lines
)
"""


def sensor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed sensor lines of a table folder."""
    return read_table(spark, tables_dir, LINES)


def sensor_readings_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed readings to one table, quarantined lines with a reason to another.

    Returns one row per line, read back from both tables.
    """
    out = out_dir or work_dir(spark, "sensor-validation")
    checked = ops.classify_readings(sensor_lines(spark, tables_dir)).persist()
    try:
        checked.where("valid").select(
            "line_id", "file_name", "file_time", "sourceTime", "serverTime", "statusCode", "value"
        ).write.mode("overwrite").parquet(f"{out}/readings")
        checked.where("NOT valid").select("line_id", "file_name", "file_time", "reason", "line").write.mode(
            "overwrite"
        ).parquet(f"{out}/quarantine")
    finally:
        checked.unpersist()
    good = spark.read.parquet(f"{out}/readings").select(
        "line_id", "file_name", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"),
        "sourceTime", "serverTime", "statusCode", "value",
    )
    bad = spark.read.parquet(f"{out}/quarantine").select(
        "line_id", "file_name", F.lit(False).alias("valid"), "reason",
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("sourceTime", "bigint"), ("serverTime", "bigint"), ("statusCode", "bigint"), ("value", "double")]],
    )
    return good.unionByName(bad)


SENSOR_READINGS_VALIDATION_SQL = _PARSED + """
, c AS (
  SELECT *, CASE
      WHEN regexp_full_match(line, '\\s*') THEN 'empty'
      WHEN doc IS NULL THEN 'malformed'
      WHEN (json_type(doc, '$.sourceTime') NOT IN ('BIGINT', 'UBIGINT', 'NULL'))
        OR (json_type(doc, '$.serverTime') NOT IN ('BIGINT', 'UBIGINT', 'NULL'))
        OR (json_type(doc, '$.statusCode') NOT IN ('BIGINT', 'UBIGINT', 'NULL')) THEN 'malformed'
      WHEN coalesce(json_type(doc, '$.statusCode'), 'NULL') = 'NULL' THEN 'missing_status'
      WHEN coalesce(json_type(doc, '$.value'), 'NULL') = 'NULL' THEN 'missing_value'
    END AS reason
  FROM p
)
SELECT line_id, file_name, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN CAST(json_extract(doc, '$.sourceTime') AS BIGINT) END AS "sourceTime",
       CASE WHEN reason IS NULL THEN CAST(json_extract(doc, '$.serverTime') AS BIGINT) END AS "serverTime",
       CASE WHEN reason IS NULL THEN CAST(json_extract(doc, '$.statusCode') AS BIGINT) END AS "statusCode",
       CASE WHEN reason IS NULL AND json_type(doc, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(doc, '$.value') AS DOUBLE) END AS value
FROM c
"""


def sensor_value_stats_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, values present, min, max and mean value per status code."""
    return ops.value_stats(sensor_lines(spark, tables_dir))


SENSOR_VALUE_STATS_BY_STATUS_SQL = _PARSED + """
, r AS (SELECT CASE WHEN json_type(doc, '$.statusCode') IN ('BIGINT', 'UBIGINT')
                    THEN CAST(json_extract(doc, '$.statusCode') AS BIGINT) END AS "statusCode",
               CASE WHEN json_type(doc, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN CAST(json_extract(doc, '$.value') AS DOUBLE) END AS v
        FROM p WHERE doc IS NOT NULL)
SELECT "statusCode", count(*) AS readings, count(v) AS "values", min(v) AS min_value, max(v) AS max_value,
       avg(v) AS mean_value
FROM r GROUP BY ALL
"""


def sensor_duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor line texts occurring more than once across the landed files."""
    return ops.duplicate_lines(sensor_lines(spark, tables_dir))


SENSOR_DUPLICATE_READINGS_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files, min(line_id) AS first_line_id
FROM sensor_lines WHERE line <> '' GROUP BY line HAVING count(*) > 1
"""


def sensor_tag_hourly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Irregular sensor readings as an hourly series: the time-weighted mean value per tag."""
    return ops.hourly_means(ops.tagged_readings(sensor_lines(spark, tables_dir)))


_TAGGED = _PARSED + """
, t AS (
  SELECT line_id, doc ->> '$.tag' AS tag, CAST(json_extract(doc, '$.sourceTime') AS BIGINT) AS src,
         CASE WHEN json_type(doc, '$.statusCode') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(doc, '$.statusCode') AS BIGINT) END AS status,
         CASE WHEN json_type(doc, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(doc, '$.value') AS DOUBLE) END AS v
  FROM p WHERE json_type(doc, '$.tag') = 'VARCHAR' AND json_type(doc, '$.sourceTime') IN ('BIGINT', 'UBIGINT')
  QUALIFY row_number() OVER (PARTITION BY tag, src ORDER BY line_id DESC) = 1
)
"""

SENSOR_TAG_HOURLY_MEANS_SQL = _TAGGED + """
, held AS (SELECT *, least(src + 3600000, coalesce(lead(src) OVER (PARTITION BY tag ORDER BY src), src + 3600000)) AS until
           FROM t),
cut AS (SELECT tag, v, h * 3600000 AS hour, least(until, (h + 1) * 3600000) - greatest(src, h * 3600000) AS ms
        FROM (SELECT *, unnest([src // 3600000, src // 3600000 + 1]) AS h FROM held WHERE status = 0 AND v IS NOT NULL))
SELECT tag, make_timestamp(hour * 1000) AS hour, CAST(sum(ms) AS BIGINT) AS good_ms, sum(v * ms) / sum(ms) AS mean_value
FROM cut WHERE ms > 0 GROUP BY tag, hour
"""

SENSOR_FAULT_PERIODS_SQL = _TAGGED.replace("  QUALIFY", "    AND json_type(doc, '$.statusCode') IN ('BIGINT', 'UBIGINT')\n  QUALIFY") + """
, s AS (SELECT *, status <> 0 AND coalesce(lag(status) OVER (PARTITION BY tag ORDER BY src), 0) = 0 AS starts FROM t),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY tag ORDER BY src) AS fault FROM s)
SELECT tag, min(src) FILTER (WHERE status <> 0) AS fault_start, min(src) FILTER (WHERE status = 0) AS fault_end,
       count(*) FILTER (WHERE status <> 0) AS readings, max(status) AS worst_status
FROM n WHERE fault > 0 GROUP BY tag, fault
"""

"""Jobs over host statistics logs gathered from many hosts (``host_log_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import hostlogs as ops
from tidemark.session import work_dir
from tidemark.sources.tables import read_table

LINES = "host_log_lines"

_TOOL = """
WITH t AS (
  SELECT *, CASE WHEN suffix(file_name, '.' || host || '.out')
                 THEN file_name[1:length(file_name) - length('.' || host || '.out')] ELSE file_name END AS tool,
         CASE WHEN regexp_matches(line, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} ')
              THEN try_strptime(line[1:19], '%Y-%m-%d %H:%M:%S') END AS pt
  FROM host_log_lines
)
"""


def host_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gathered host log lines of a table folder."""
    return read_table(spark, tables_dir, LINES)


def host_log_volume_by_tool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, empty and unprefixed lines and bytes per host and tool."""
    return ops.volume(host_log_lines(spark, tables_dir))


HOST_LOG_VOLUME_BY_TOOL_SQL = _TOOL + """
SELECT host, tool, count(*) AS lines, count(*) FILTER (WHERE line = '') AS empty_lines,
       count(*) FILTER (WHERE line <> '' AND pt IS NULL) AS unprefixed_lines, CAST(sum(octet_length(encode(line))) AS BIGINT) AS bytes
FROM t GROUP BY ALL
"""


def host_cpu_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average vmstat CPU shares per host and minute."""
    return ops.cpu_per_minute(host_log_lines(spark, tables_dir))


HOST_CPU_PER_MINUTE_SQL = _TOOL + """
, s AS (SELECT host, pt, regexp_split_to_array(regexp_replace(line[21:], '^\\s+|\\s+$', '', 'g'), '\\s+') AS f FROM t
        WHERE tool = 'vmstat' AND pt IS NOT NULL AND regexp_full_match(regexp_replace(line[21:], '^\\s+|\\s+$', '', 'g'), '\\d+(\\s+\\d+){16}'))
SELECT host, date_trunc('minute', pt) AS minute, count(*) AS samples,
       avg(CAST(f[13] AS BIGINT)) AS avg_us, avg(CAST(f[14] AS BIGINT)) AS avg_sy,
       avg(CAST(f[15] AS BIGINT)) AS avg_id, avg(CAST(f[16] AS BIGINT)) AS avg_wa
FROM s GROUP BY ALL
"""


def netstat_connection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections per host, protocol and tcp state from netstat logs."""
    return ops.connections(host_log_lines(spark, tables_dir))


NETSTAT_CONNECTION_COUNTS_SQL = _TOOL + """
, s AS (SELECT host, list_filter(regexp_split_to_array(regexp_replace(line[21:], '^\\s+|\\s+$', '', 'g'), '\\s+'), lambda x: x <> '') AS f
        FROM t WHERE tool = 'netstat.pan' AND pt IS NOT NULL)
SELECT host, f[1] AS proto, CASE WHEN f[1] IN ('tcp', 'tcp6') THEN f[6] END AS state, count(*) AS connections
FROM s WHERE f[1] IN ('tcp', 'tcp6', 'udp', 'udp6') GROUP BY ALL
"""


def host_log_filter_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector-style filter: tcp/udp netstat lines squeezed, idle top lines dropped."""
    return ops.collector_filter(host_log_lines(spark, tables_dir))


HOST_LOG_FILTER_NORMALIZE_SQL = _TOOL + """
SELECT line_id, host, tool, regexp_replace(line, ' +', ' ', 'g') AS line FROM t
WHERE tool = 'netstat.pan' AND regexp_matches(line, '(^|[^A-Za-z0-9_])(tcp|udp)([^A-Za-z0-9_]|$)')
UNION ALL
SELECT line_id, host, tool, line FROM t WHERE tool = 'top.processes' AND NOT regexp_matches(line, ' 0\\.0 *0\\.0 ')
"""


def host_busiest_process_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The command using most CPU per host and hour, beside the host's mean idle share."""
    return ops.busiest_processes(host_log_lines(spark, tables_dir))


HOST_BUSIEST_PROCESS_BY_HOUR_SQL = _TOOL + """
, s AS (SELECT host, tool, date_trunc('hour', pt) AS hour,
               regexp_split_to_array(regexp_replace(line[21:], '^\\s+|\\s+$', '', 'g'), '\\s+') AS f FROM t WHERE pt IS NOT NULL),
c AS (SELECT host, hour, f[12] AS command, sum(CAST(f[9] AS DECIMAL(10,1))) AS cpu_sum FROM s
      WHERE tool = 'top.processes' AND len(f) = 12 AND regexp_full_match(f[9], '[0-9]{1,4}(\\.[0-9])?') GROUP BY ALL),
i AS (SELECT host, hour, avg(CAST(f[15] AS BIGINT)) AS avg_idle FROM s
      WHERE tool = 'vmstat' AND len(f) = 17 AND len(list_filter(f, lambda x: NOT regexp_full_match(x, '[0-9]+'))) = 0 GROUP BY ALL)
SELECT c.host, c.hour, command, CAST(cpu_sum AS DECIMAL(20,1)) AS cpu_sum, avg_idle
FROM c LEFT JOIN i ON c.host IS NOT DISTINCT FROM i.host AND c.hour = i.hour
QUALIFY row_number() OVER (PARTITION BY c.host, c.hour ORDER BY cpu_sum DESC, command) = 1
"""

STATISTICS_TOPICS = ["/srv/ops:hoststats", "/srv/ops:metrics", "/srv/ops:metrics_raw", "/srv/ops:edge_metrics"]


def host_logs_from_topics(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Host statistics gathered from topics into one text log per tool and host; returns the lines."""
    gathered = ops.gathered_lines(read_table(spark, tables_dir, "topic_records"), STATISTICS_TOPICS)
    path = out_path or work_dir(spark, "host-logs")
    gathered.select("file_name", "line").write.mode("errorifexists").partitionBy("file_name").text(path)
    return gathered


HOST_LOGS_FROM_TOPICS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", decode(key) AS host, "timestamp" AS ts,
                  regexp_replace(decode(value), ' +', ' ', 'g') AS txt
           FROM topic_records WHERE key IS NOT NULL AND value IS NOT NULL
           AND topic IN ('/srv/ops:hoststats', '/srv/ops:metrics', '/srv/ops:metrics_raw', '/srv/ops:edge_metrics'))
SELECT topic, "partition", "offset", host, split_part(topic, ':', 2) || '.' || host || '.out' AS file_name,
       CASE WHEN regexp_matches(txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} ') THEN txt
            ELSE strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S ') || txt END AS line
FROM r
"""

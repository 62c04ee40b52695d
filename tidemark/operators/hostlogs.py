"""Host statistics logs gathered from many hosts (vmstat, netstat, top, ...).

Lines start with a ``yyyy-MM-dd HH:mm:ss `` prefix stamped by the collector;
the tool is the file name without its ``.<host>.out`` suffix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.binary import utf8_text
from tidemark.functions.text import squeeze_spaces, stamp_line, strip_suffix, trim_whitespace
from tidemark.functions.time import log_prefix_time, utc_hour
from tidemark.sources.records import RECORD_KEY, distinct_records

# Column names of one vmstat sample line, in order.
VMSTAT_FIELDS = [
    "r", "b", "swpd", "free", "buff", "cache", "si", "so", "bi", "bo",
    "in", "cs", "us", "sy", "id", "wa", "st",
]
# Connection protocols counted from netstat output.
NETSTAT_PROTOCOLS = ["tcp", "tcp6", "udp", "udp6"]
# The collector keeps netstat lines holding these whole words ...
NETSTAT_KEEP = r"(?<![A-Za-z0-9_])(tcp|udp)(?![A-Za-z0-9_])"
# ... and drops top lines of idle processes (0.0 CPU and 0.0 memory).
TOP_IDLE = r" 0\.0 *0\.0 "


def with_tool(lines: DataFrame) -> DataFrame:
    """Add ``tool`` (file name minus ``.<host>.out``) and ``prefix_time``."""
    suffix = F.concat(F.lit("."), F.col("host"), F.lit(".out"))
    return lines.withColumn("tool", strip_suffix(F.col("file_name"), suffix)).withColumn(
        "prefix_time", log_prefix_time(F.col("line"))
    )


def _fields(lines: DataFrame) -> DataFrame:
    rest = trim_whitespace(F.substring(F.col("line"), 21, 1 << 30))
    return lines.withColumn("_rest", rest).withColumn(
        "fields", F.filter(F.split(F.col("_rest"), r"\s+", -1), lambda t: t != "")
    )


def volume(lines: DataFrame) -> DataFrame:
    """Lines, empty lines, unprefixed lines and UTF-8 bytes per host and tool."""
    tagged = with_tool(lines)
    return tagged.groupBy("host", "tool").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line") == "").alias("empty_lines"),
        F.count_if((F.col("line") != "") & F.col("prefix_time").isNull()).alias("unprefixed_lines"),
        F.sum(F.octet_length("line")).cast("bigint").alias("bytes"),
    )


def vmstat_samples(lines: DataFrame) -> DataFrame:
    """Prefixed vmstat lines of exactly 17 unsigned integers, typed."""
    tagged = _fields(with_tool(lines).where((F.col("tool") == "vmstat") & F.col("prefix_time").isNotNull()))
    sample = tagged.where(F.regexp_like(F.col("_rest"), F.lit(r"^\d+(\s+\d+){16}$")))
    cols = [F.col("fields")[i].try_cast("long").alias(name) for i, name in enumerate(VMSTAT_FIELDS)]
    return sample.select("host", "prefix_time", *cols)


def cpu_per_minute(lines: DataFrame) -> DataFrame:
    """Average user, system, idle and wait CPU shares per host and minute."""
    samples = vmstat_samples(lines)
    return samples.groupBy("host", F.date_trunc("minute", "prefix_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("us").alias("avg_us"),
        F.avg("sy").alias("avg_sy"),
        F.avg("id").alias("avg_id"),
        F.avg("wa").alias("avg_wa"),
    )


def busiest_processes(lines: DataFrame) -> DataFrame:
    """Per host and hour, the command with the greatest sum of CPU percent, and the mean idle share of the host.

    Hours without process lines give no row; ties go to the first command in
    code-point order.
    """
    tagged = _fields(with_tool(lines).where(F.col("tool").isin("top.processes", "vmstat") & F.col("prefix_time").isNotNull()))
    percent = F.try_element_at("fields", F.lit(9))
    is_process = (F.col("tool") == "top.processes") & (F.size("fields") == 12) & percent.rlike(r"^[0-9]{1,4}(\.[0-9])?$")
    is_sample = (F.col("tool") == "vmstat") & F.col("_rest").rlike(r"^[0-9]+(\s+[0-9]+){16}$")
    usage = tagged.select(
        "host", utc_hour(F.col("prefix_time")).alias("hour"),
        F.when(is_process, F.try_element_at("fields", F.lit(12))).alias("command"),
        F.when(is_process, percent.try_cast("decimal(10,1)")).alias("cpu"),
        F.when(is_sample, F.try_element_at("fields", F.lit(15)).try_cast("long")).alias("idle"),
    )
    by_command = usage.groupBy("host", "hour", "command").agg(
        F.sum("cpu").alias("cpu_sum"), F.sum("idle").alias("idle"), F.count("idle").alias("samples")
    )
    busiest = F.min(F.when(F.col("command").isNotNull(), F.struct((-F.col("cpu_sum")).alias("less"), "command", "cpu_sum")))
    hours = by_command.groupBy("host", "hour").agg(busiest.alias("top"), F.try_divide(F.sum("idle"), F.sum("samples")).alias("avg_idle"))
    return hours.where("top is not null").select("host", "hour", "top.command", "top.cpu_sum", "avg_idle")


def gathered_lines(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Host statistics records as log lines: spaces squeezed, stamped unless they already are.

    Adds ``host``, ``file_name`` (``<tool>.<host>.out``) and ``line``; records
    without a key or value are left out, and copies of a record count once.
    """
    squeezed = squeeze_spaces(utf8_text(F.col("value")))
    is_stamped = squeezed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} ")
    host = utf8_text(F.col("key"))
    tool = F.expr("substring(topic, instr(topic, ':') + 1)")
    kept = records.where(F.col("topic").isin(list(topics)) & F.col("key").isNotNull() & F.col("value").isNotNull())
    return distinct_records(
        kept.select(
            *RECORD_KEY, host.alias("host"), F.concat(tool, F.lit("."), host, F.lit(".out")).alias("file_name"),
            F.when(is_stamped, squeezed).otherwise(stamp_line(squeezed, F.col("timestamp"))).alias("line"),
        )
    )


def connections(lines: DataFrame) -> DataFrame:
    """Connections per host, protocol and (for tcp) state from netstat logs."""
    tagged = _fields(with_tool(lines).where((F.col("tool") == "netstat.pan") & F.col("prefix_time").isNotNull()))
    proto = F.try_element_at("fields", F.lit(1))
    state = F.when(proto.isin("tcp", "tcp6"), F.try_element_at("fields", F.lit(6)))
    return (
        tagged.where(proto.isin(NETSTAT_PROTOCOLS))
        .groupBy("host", proto.alias("proto"), state.alias("state"))
        .agg(F.count(F.lit(1)).alias("connections"))
    )


def collector_filter(lines: DataFrame) -> DataFrame:
    """Keep tcp/udp netstat lines (spaces squeezed) and non-idle top lines."""
    line = F.col("line")
    is_netstat, is_top = F.col("tool") == "netstat.pan", F.col("tool") == "top.processes"
    kept = with_tool(lines).where(
        (is_netstat & F.regexp_like(line, F.lit(NETSTAT_KEEP))) | (is_top & ~F.regexp_like(line, F.lit(TOP_IDLE)))
    )
    return kept.select("line_id", "host", "tool", F.when(is_netstat, squeeze_spaces(line)).otherwise(line).alias("line"))


def normalize_lines(lines: DataFrame, time_col: str) -> DataFrame:
    """Squeeze runs of spaces and stamp each line with its row's time."""
    return lines.withColumn("line", stamp_line(squeeze_spaces(F.col("line")), F.col(time_col)))

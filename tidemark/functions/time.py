"""Date and time parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Birth dates as written: four-digit year, month and day of one or two digits.
_YMD = r"^\d{4}-\d{1,2}-\d{1,2}$"
# Log lines gathered from hosts start with this timestamp and one space.
_LOG_PREFIX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} "


def parse_unpadded_date(text: Column) -> Column:
    """Parse ``yyyy-M-d`` with optional zero padding; null unless a real date."""
    return F.when(F.regexp_like(text, F.lit(_YMD)), F.try_to_date(text, "yyyy-M-d"))


def log_prefix_time(line: Column) -> Column:
    """Timestamp of a ``yyyy-MM-dd HH:mm:ss `` line prefix; null when absent or invalid."""
    return F.when(
        F.regexp_like(line, F.lit(_LOG_PREFIX)),
        F.try_to_timestamp(F.substring(line, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds, truncated toward zero."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.when(micros >= 0, F.floor(micros / F.lit(1000))).otherwise(
        -F.floor(-micros / F.lit(1000))
    ).cast("bigint")


def format_utc(ts: Column, pattern: str) -> Column:
    """Render a timestamp's UTC wall-clock time, whatever the session time zone."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts), pattern)


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


# The first and last millisecond of the years 1 to 9999.
_FIRST_MILLI, _LAST_MILLI = -62_135_596_800_000, 253_402_300_799_999


def is_timestamp_millis(ms: Column) -> Column:
    """True when epoch milliseconds fall in the years 1 to 9999."""
    return ms.between(_FIRST_MILLI, _LAST_MILLI)


def timestamp_of_millis(ms: Column) -> Column:
    """The timestamp of epoch milliseconds; null outside the years 1 to 9999 (a feed may send nanoseconds)."""
    return F.timestamp_millis(F.when(is_timestamp_millis(ms), ms))

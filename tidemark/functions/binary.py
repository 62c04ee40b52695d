"""Text views of binary message keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence by U+FFFD.

    A plain ``CAST(data AS STRING)`` keeps invalid bytes inside the string;
    ``make_valid_utf8`` substitutes them.  Null stays null.
    """
    return F.make_valid_utf8(data.cast("string"))


def is_valid_utf8(data: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (RFC 3629); null for null.

    Overlong forms, surrogates and code points above U+10FFFF are rejected;
    the empty byte string is valid.
    """
    return F.is_valid_utf8(data.cast("string"))


def byte_length(data: Column) -> Column:
    """Length in bytes, with null counting 0."""
    return F.coalesce(F.octet_length(data), F.lit(0)).cast("bigint")


def null_as_text(text: Column) -> Column:
    """Render a null value as the word ``null``, as string interpolation does."""
    return F.coalesce(text, F.lit("null"))

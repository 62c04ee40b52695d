"""Column functions: tokenizer, strict JSON objects, UTF-8 checks, dates."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tidemark.functions.binary import is_valid_utf8, utf8_text
from tidemark.functions.json import json_integer, json_object, json_string
from tidemark.functions.time import log_prefix_time, parse_unpadded_date


def java_split_space(line: str) -> list[str]:
    """Model of the JVM's String.split(" "): trailing empty tokens removed."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TOKEN_CASES = [
    ("a a", ["a", "a"]),
    ("a  a ", ["a", "", "a"]),
    (" a", ["", "a"]),
    ("", [""]),
    ("  ", []),
    ("a\ta", ["a\ta"]),
]


# Made-up payloads for these tests, some deliberately broken.
JSON_CASES = [
    ('{"a":1}', True),
    ('{"a":1,"a":2}', True),
    ('{"a":1}}', True),  # one surplus brace is accepted
    ('{"a":1}} ', True),
    ('{"a":1}}}', False),
    ('  {"a":{"b":1}}  ', True),
    ('{"a":1', False),  # cut short
    ('{"a":1} x', False),  # trailing text
    ("[1,2]", False),  # not an object
    ('"text"', False),
    ("", False),
    ("   ", False),
    ("error: sensor offline", False),
    ('{"a":1,}', False),
    ("{'a':1}", False),
    ('{"a":01}', False),
    ('{"a":1}]', False),
    ('{"a":1}] junk', False),
    ('{"a":1}] {"b":2}', False),
    ('{"a":[{"b":1}]}', True),
    ('{"a":1},{"b":2}', False),
]


@pytest.mark.parametrize("text,valid", JSON_CASES)
def test_json_object_is_strict(spark, text, valid):
    df = spark.createDataFrame([(text,)], "t string")
    assert (df.select(json_object(F.col("t")).isNotNull().alias("ok")).first().ok) is valid


def test_json_field_types_are_checked(spark):
    df = spark.createDataFrame([('{"i": 5, "s": "5", "d": 5.5, "n": null}',)], "t string")
    doc = json_object(F.col("t"))
    row = df.select(
        json_integer(doc, "$.i").alias("i"),
        json_integer(doc, "$.s").alias("s_as_int"),
        json_integer(doc, "$.d").alias("d_as_int"),
        json_integer(doc, "$.n").alias("n_as_int"),
        json_string(doc, "$.s").alias("s"),
        json_string(doc, "$.i").alias("i_as_str"),
    ).first()
    assert (row.i, row.s_as_int, row.d_as_int, row.n_as_int, row.s, row.i_as_str) == (5, None, None, None, "5", None)


# Byte strings made up for this test, several deliberately invalid.
UTF8_CASES = [b"abc", b"", b"\xc0\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xe2\x82", b"a\xffb", "é😀".encode()]


def test_utf8_validity_and_replacement_match_python(spark):
    df = spark.createDataFrame([(b,) for b in UTF8_CASES] + [(None,)], "b binary")
    rows = df.select(is_valid_utf8(F.col("b")).alias("ok"), utf8_text(F.col("b")).alias("text")).collect()
    for raw, row in zip(UTF8_CASES, rows):
        try:
            raw.decode("utf-8")
            expected = True
        except UnicodeDecodeError:
            expected = False
        assert row.ok is expected
        assert row.text == raw.decode("utf-8", "replace")
    assert rows[-1].ok is None and rows[-1].text is None


DATE_CASES = [
    ("1974-1-29", date(1974, 1, 29)),
    ("1974-01-09", date(1974, 1, 9)),
    ("1974-2-30", None),
    ("2000-2-29", date(2000, 2, 29)),
    ("1900-2-29", None),
    ("29/01/1974", None),
    ("", None),
    (None, None),
    ("1974-1-9 ", None),
]


@pytest.mark.parametrize("text,expected", DATE_CASES)
def test_parse_unpadded_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(parse_unpadded_date(F.col("d")).alias("x")).first().x == expected


def test_log_prefix_time(spark):
    df = spark.createDataFrame(
        [("2026-02-02 01:02:03 tcp 0 0",), ("2026-02-30 01:02:03 x",), ("sda 1 2",), ("",)], "l string"
    )
    got = [r.t for r in df.select(log_prefix_time(F.col("l")).alias("t")).collect()]
    assert got[0] is not None and got[1:] == [None, None, None]

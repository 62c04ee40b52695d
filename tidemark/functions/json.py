"""Strict JSON objects as Spark variants.

``try_parse_json`` stops after the first JSON value and ignores whatever
follows it, so on its own it accepts ``{"a":1} trailing text``.  Wrapping the
text in brackets makes the parser read to the end: ``[<text>]`` parses only
when the text is exactly one JSON value (RFC 8259, white space around it
allowed) or a comma-separated list of values, which the single-element check
rules out.  Payloads from the sensor and telemetry feeds may end in one
surplus ``}``; :func:`json_object` accepts that form too.

Field readers check the JSON type of the value, because ``try_variant_get``
casts (the string ``"12"`` would otherwise read as the integer 12).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# An object may repeat a name, and the last value counts.  Spark takes that from the session when it analyses an expression.
_REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"

_LEADING_BRACE = r"^[ \t\n\r]*\{"
_TRAILING_BRACE = r"\}[ \t\n\r]*$"


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst does not share a costly subexpression between the condition and
    the result of a ``CASE``; binding it through a one-element ``transform``
    computes it once per row.
    """
    return F.transform(F.array(value), body)[0]


def _strict_single_value(text: Column) -> Column:
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    # A text with its own closing bracket after the object ends the array early, and the parser ignores what
    # follows; as the value of a field such a text does not parse.
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    wrapped = F.when(~F.regexp_like(text, F.lit(r"\}\s*\]")) | field.isNotNull(), wrapped)
    return bind(
        wrapped,
        lambda w: F.when(F.try_variant_get(w, "$[1]", "variant").isNull(), F.try_variant_get(w, "$[0]", "variant")),
    )


def json_object(text: Column, allow_surplus_brace: bool = True) -> Column:
    """Parse ``text`` as one JSON object; null when it is not one.

    With ``allow_surplus_brace`` a single extra ``}`` at the end (before any
    trailing white space) is ignored when the text does not parse as is.
    When an object repeats a name, the last value counts.
    The text is parsed once per row (twice only for the surplus-brace form).
    """
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set(_REPEATED_NAMES, "true")

    def parse(t: Column) -> Column:
        parsed = _strict_single_value(t)
        if allow_surplus_brace:
            parsed = F.coalesce(
                parsed,
                F.when(
                    F.regexp_like(t, F.lit(_TRAILING_BRACE)),
                    _strict_single_value(F.regexp_replace(t, _TRAILING_BRACE, "")),
                ),
            )
        return F.when(F.regexp_like(t, F.lit(_LEADING_BRACE)), parsed)

    return bind(text, parse)


def _field(doc: Column, path: str, check, cast: str) -> Column:
    value = F.try_variant_get(doc, path, "variant")
    return bind(value, lambda v: F.when(check(F.schema_of_variant(v)), F.try_variant_get(v, "$", cast)))


def json_type(doc: Column, path: str) -> Column:
    """JSON type name of the value at ``path``: BIGINT, STRING, OBJECT<...>, VOID, ...

    Null when the path is missing.
    """
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def has_field(doc: Column, path: str) -> Column:
    """True when the path exists, even when it holds JSON null."""
    return F.try_variant_get(doc, path, "variant").isNotNull()


def json_integer(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer that fits 64 bits, else null."""
    return _field(doc, path, lambda kind: kind == "BIGINT", "bigint")


def json_string(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return _field(doc, path, lambda kind: kind == "STRING", "string")


def json_boolean(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON boolean, else null."""
    return _field(doc, path, lambda kind: kind == "BOOLEAN", "boolean")


def json_number(doc: Column, path: str) -> Column:
    """The value at ``path`` as a double when it is a JSON number, else null."""
    def numeric(kind: Column) -> Column:
        return (kind == "BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE")

    return _field(doc, path, numeric, "double")


def is_present(doc: Column, path: str) -> Column:
    """True when the path exists and does not hold JSON null."""
    kind = json_type(doc, path)
    return kind.isNotNull() & (kind != "VOID")


def indented_json(text: Column) -> Column:
    """Indent JSON text (two spaces, key order kept); null when it does not parse.

    Spark renders variants and structs compactly only, so this one step is an
    Arrow-batched pandas UDF; callers apply it only to rows already known to
    hold a JSON object.  The function is a closure so that it ships to the
    Python workers by value.
    """
    from pyspark.sql.functions import pandas_udf

    def indent_batch(texts):
        import json as _json

        import pandas as pd

        def indent(value):
            if value is None:
                return None
            stripped = value.rstrip()
            candidates = [value] + ([stripped[:-1]] if stripped.endswith("}") else [])
            for candidate in candidates:
                try:
                    return _json.dumps(_json.loads(candidate), indent=2, ensure_ascii=False)
                except ValueError:
                    continue
            return None

        return pd.Series([indent(v) for v in texts], dtype=object)

    return pandas_udf(indent_batch, "string")(text)

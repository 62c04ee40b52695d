"""Find and remove personal data, and the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  The corpus then tells which other terms reveal them: a term that
stands beside a protected value wherever it occurs carries as much information
as the value itself.  With N documents, n(v) of them holding the value, n(t)
the term and n(v, t) both side by side, the term discloses the share

    log(N n(v, t) / (n(v) n(t))) / log(N / n(v))

of the value's information; terms that reach the threshold are removed too.

All of it is DataFrame and SQL expressions.  Spark gives no match positions,
so they are summed up from the lengths of the matches and of the pieces
between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import Workspace

# Patterns start only where a run of their first characters starts (or a match has just ended) and never give
# characters back, so that a long run without a match costs one pass.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"\p{L}{3,}"

KINDS = ("email", "ip", "card", "phone", "term")
SPAN = "array<struct<kind:string,start:int,end:int>>"


def _matches(text: Column, pattern: Column, kind: str, kept, possible: Column) -> Column:
    """Spans of all matches that ``kept`` accepts, in order; texts that are not ``possible`` are not searched."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, F.lit(-1))
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        low = done["at"] + F.length(pair["0"])
        high = low + F.length(pair["1"])
        span = F.struct(low.alias("start"), high.alias("end"), pair["1"].alias("value"))
        spans = F.concat(F.coalesce(done["spans"], F.array().cast("array<struct<start:int,end:int,value:string>>")), F.array(span))
        return F.struct(high.alias("at"), spans.alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda a, b: F.struct(a.alias("0"), b.alias("1")))
    spans = F.aggregate(pairs, start, step, lambda done: done["spans"])
    good = F.transform(
        F.filter(spans, lambda s: kept(s["value"])),
        lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return F.coalesce(F.when(possible, good), F.array().cast(SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_octet(part: Column) -> Column:
    number = F.regexp_replace(part, "^0+", "")
    return (F.length(number) < 3) | ((F.length(number) == 3) & (number <= "255"))


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        twice = F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + twice

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def pattern_spans(text: Column) -> Column:
    """Spans (kind, start, end; in characters, end exclusive) of the four patterns, by kind, then start.

    IP addresses need parts up to 255, card numbers 16 to 19 digits with a
    valid check digit, phone numbers 8 to 15 digits.
    """
    return F.concat(
        _matches(text, F.lit(EMAIL), "email", lambda v: F.lit(True), F.contains(text, F.lit("@"))),
        _matches(
            text, F.lit(IP), "ip",
            lambda v: F.forall(F.split(v, "\\."), _is_octet),
            text.rlike(r"[0-9]\.[0-9]++\.[0-9]"),
        ),
        _matches(
            text, F.lit(CARD), "card",
            lambda v: F.when(F.length(_digits(v)).between(16, 19), _luhn(_digits(v))).otherwise(False),
            text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"),
        ),
        _matches(text, F.lit(PHONE), "phone", lambda v: F.length(_digits(v)).between(8, 15), F.contains(text, F.lit("+"))),
    )


def _disclosing_terms(found: DataFrame, docs: DataFrame, space: Workspace, disclosure: float, support: int, reach: int) -> DataFrame:
    """Terms that give protected values away: (term)."""
    mention = found.select("doc_id", "text", F.explode("spans").alias("span"))
    before = F.substring_index(F.substring("text", F.lit(1), F.col("span.start")), "\n", -1)
    after = F.substring_index(F.substring("text", F.col("span.end") + 1, F.length("text")), "\n", 1)
    context = F.lower(F.concat_ws(" ", F.right(before, F.lit(reach)), F.left(after, F.lit(reach))))
    value = F.substring("text", F.col("span.start") + 1, F.col("span.end") - F.col("span.start"))
    beside = mention.select("doc_id", F.lower(value).alias("value"), context.alias("context")).select(
        "doc_id", "value", F.xxhash64("context").alias("context"),
        F.explode(F.array_distinct(F.regexp_extract_all("context", F.lit(TERM), F.lit(0)))).alias("term"),
    )
    holders = mention.groupBy(F.lower(value).alias("value")).agg(F.count_distinct("doc_id").alias("n_value"))
    together = (
        beside.groupBy("value", "term")
        .agg(F.count_distinct("context").alias("contexts"), F.count_distinct("doc_id").alias("n_both"))
        .where(F.col("contexts") >= support)
    )
    suspects = space.save(together.join(holders, "value"))
    total = docs.select(F.count("*").alias("n")).first()["n"]
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))
    known = words.groupBy("term").agg(F.count("*").alias("n_term"))
    told = F.log(total * F.col("n_both") / (F.col("n_value") * F.col("n_term")))
    return space.save(
        suspects.join(known, "term").where(told >= disclosure * F.log(total / F.col("n_value"))).where(F.col("n_value") < total)
        .select("term").distinct()
    )


def personal_data(docs: DataFrame, disclosure: float = 0.9, support: int = 3, reach: int = 100) -> DataFrame:
    """Add ``spans`` to all documents: personal data and the terms that disclose it.

    Needs ``doc_id`` and ``text``; all columns are kept, and an existing
    ``spans`` is replaced.  A span has ``kind`` (email, ip, card, phone or
    term), ``start`` and ``end`` in characters; spans are ordered by kind, then
    start, and may overlap across kinds.  A null or empty text has none.

    A term counts as beside a value within ``reach`` characters on its line.
    Only terms seen so in ``support`` different contexts are judged, and copies
    of a text are one context: a word that merely occurs once next to an
    address is not removed.  Repeated rows are searched each; repeated or null
    ids count as one document in the statistics.
    """
    space = Workspace(docs, "personal-data")
    marked = docs.withColumn("spans", pattern_spans(F.col("text")))
    found = space.save(marked.where(F.size("spans") > 0).select("doc_id", "text", "spans"))
    terms = _disclosing_terms(found, docs, space, disclosure, support, reach)
    words = docs.select(
        "doc_id", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term")
    )
    present = space.save(words.join(terms, "term").groupBy("doc_id").agg(F.array_sort(F.collect_set("term")).alias("_terms")))
    joined = marked.join(present.withColumnRenamed("doc_id", "_of"), F.expr("doc_id <=> _of"), "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_terms", "|"), F.lit(r")(?!\p{L})"))
    extra = _matches(F.col("text"), pattern, "term", lambda v: F.lit(True), F.col("_terms").isNotNull())
    return joined.withColumn("spans", F.concat("spans", extra)).drop("_of", "_terms")


def sanitized(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        clear = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(clear, tag))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    by_start = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))

    def rest(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(by_start, start, step, rest)).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Count and list the personal data of every document."""
    found = personal_data(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS[:4]]
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

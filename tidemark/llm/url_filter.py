"""Judge web captures by the block lists that were in force when they were fetched.

A list is a log of dated additions and removals.  It becomes validity intervals
per entry, and every capture is joined to the entries that were active at its
fetch time and name its host, a parent domain, or a path above its page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def entry_periods(changes: DataFrame) -> DataFrame:
    """When each entry was listed: (entry, listed_from, listed_until), the end exclusive and null while it lasts.

    ``changes`` has ``entry``, ``listed`` (true when added, false when removed)
    and ``dated``.  Rows with a null are ignored, as are repeats; of changes at
    one time a removal comes last.  Additions of a listed entry change nothing.
    """
    by_time = Window.partitionBy("entry").orderBy("dated", F.col("listed").desc())
    known = changes.select(F.lower("entry").alias("entry"), "listed", "dated").dropna().distinct()
    turns = known.withColumn("before", F.lag("listed").over(by_time)).where("before is null or before <> listed")
    return (
        turns.withColumn("until", F.lead("dated").over(by_time))
        .where("listed and (until is null or until > dated)")
        .select("entry", F.col("dated").alias("listed_from"), F.col("until").alias("listed_until"))
    )


def url_keys(url: Column) -> Column:
    """Entries that would cover a URL: its host, all parent domains, and the host with each leading part of the path.

    Top-level domains are no entries, and an IPv4 address has no parents.
    """
    rest = F.regexp_replace(F.trim(url), r"^(?i)[a-z][a-z0-9+.-]*:(?://)?|^//", "")
    place = F.regexp_replace(F.regexp_extract(rest, r"^[^?#]*", 0), r"^[^/]*@", "")
    host = F.lower(F.regexp_replace(F.substring_index(place, "/", 1), r"\.?(?::[0-9]*)?$", ""))
    labels = F.split(host, r"\.")
    parents = F.when(host.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), 1).otherwise(F.greatest(F.size(labels) - 1, F.lit(1)))
    domains = F.transform(F.sequence(F.lit(1), parents), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = F.filter(F.split(F.lower(F.substring(place, F.length(F.substring_index(place, "/", 1)) + 1, F.length(place))), "/"), lambda p: p != "")
    paths = F.when(
        F.size(parts) > 0,
        F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, i), "/"))),
    ).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Whether each capture was on the list when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``; other columns are
    ignored.  Returns a row per capture: ``page_id``, ``url``, ``fetched_at``,
    ``blocked``, and the most specific active ``entry`` with ``listed_from``
    (both null if there is none).  A null or hostless URL and a null time are
    not blocked.  Repeated captures are judged once each.

    Captures are joined by single keys, so a host with a large share of all
    pages is a skewed join key, which Spark splits.
    """
    marked = captures.select("page_id", "url", "fetched_at", F.monotonically_increasing_id().alias("row"))
    keys = marked.select("row", "fetched_at", F.explode(url_keys(F.col("url"))).alias("entry"))
    active = keys.join(entry_periods(changes), "entry").where(
        "fetched_at >= listed_from and (listed_until is null or fetched_at < listed_until)"
    )
    best = active.groupBy("row").agg(F.max(F.struct(F.length("entry").alias("length"), "entry", "listed_from")).alias("best"))
    return marked.join(best, "row", "left").select(
        "page_id", "url", "fetched_at", F.col("best").isNotNull().alias("blocked"), "best.entry", "best.listed_from"
    )

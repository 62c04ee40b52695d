"""The URL filter against a plain search of the log of changes, on addresses made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tidemark.llm.url_filter import judge_captures

CAPTURES, CHANGES = "page_id long, url string, fetched_at timestamp", "entry string, listed boolean, dated timestamp"


def listed_since(changes: list[tuple], entry: str, at: datetime) -> datetime | None:
    """Since when the entry has been on the list at a time; of changes at one time a removal comes last."""
    since = None
    for _, listed, dated in sorted({c for c in changes if c[0] == entry and c[2] <= at}, key=lambda c: (c[2], not c[1])):
        since = (since or dated) if listed else None
    return since


def test_verdicts_match_a_search_of_the_log(spark):
    pick = random.Random(11)
    hosts = ["a.example", "b.a.example", "c.b.a.example", "other.test", "10.2.3.4", "2.3.4.5", "localhost"]
    names = [*hosts, "a.example/x", "a.example/x/y", "3.4", "example", "test", "4.5"]

    def day() -> datetime:
        return datetime(2026, 1, 1) + timedelta(days=pick.randrange(30))

    changes = [(pick.choice(names), pick.random() < 0.6, day()) for _ in range(120)]
    captures = [
        (i, f"http://{pick.choice(hosts)}{pick.choice(['', '/', '/x', '/x/y?q', '/xy'])}", day()) for i in range(300)
    ] + [(900, None, day()), (901, "http://a.example", None), (902, "http://a.example/" + "x/" * 500, day())]
    found = {r["page_id"]: r for r in judge_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(changes, CHANGES)).collect()}
    for page_id, url, at in captures:
        covering = []
        if url and at:
            host, *parts = [p for p in url.removeprefix("http://").split("?")[0].split("/") if p]
            labels = host.split(".")
            above = [] if host[0].isdigit() else [".".join(labels[i:]) for i in range(1, len(labels) - 1)]
            covering = [host, *above, *("/".join([host, *parts[: i + 1]]) for i in range(len(parts)))]
        active = {e: since for e in covering if (since := listed_since(changes, e, at))}
        row = found[page_id]
        assert row["blocked"] == bool(active), url
        assert row["entry"] == max(active, key=len, default=None) and row["listed_from"] == active.get(row["entry"]), url


def test_empty_tables_and_clashing_columns(spark):
    rows, changes = [(1, "http://a.example", datetime(2026, 1, 2))], [("a.example", True, datetime(2026, 1, 1))]
    clash = "page_id long, url string, fetched_at timestamp, entry string, row string, blocked string"
    wide = spark.createDataFrame([(*rows[0], "e", "r", "b")], clash)
    assert [r["blocked"] for r in judge_captures(wide, spark.createDataFrame(changes, CHANGES)).collect()] == [True]
    assert [r["blocked"] for r in judge_captures(wide, spark.createDataFrame([], CHANGES)).collect()] == [False]
    assert judge_captures(spark.createDataFrame([], CAPTURES), spark.createDataFrame(changes, CHANGES)).count() == 0

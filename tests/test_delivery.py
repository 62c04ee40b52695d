"""Catch-up times, repeated reads, exact percentiles and as-of lookups against plain Python, on made-up rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tidemark.operators import percentiles
from tidemark.operators.delivery import catch_up_times, reread_counts
from tidemark.sources.records import RECORD_SCHEMA

T0 = datetime(2026, 2, 2)
COMMITS = "commit_id long, group_id string, topic string, partition int, committed_offset long, committed_at timestamp"


def nearest_rank(values: list[int], percent: int) -> int:
    return sorted(values)[math.ceil(len(values) * percent / 100) - 1]


@pytest.mark.parametrize("step_bits", [22, 3])
def test_percentiles_match_a_sort(spark, monkeypatch, step_bits):
    monkeypatch.setattr(percentiles, "STEP_BITS", step_bits)
    pick, groups = random.Random(1), defaultdict(list)
    for _ in range(400):
        value = pick.choice([pick.randrange(-50, 50), pick.randrange(-(1 << 63), 1 << 63), 7])
        groups[pick.choice(["hot", "hot", "a", "b"])].append(value)
    groups["one"] = [-(1 << 63)]
    rows = [(k, v) for k, values in groups.items() for v in values] + [("none", None), ("a", None)]
    found = percentiles.exact_percentiles(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", [1, 50, 99, 100])
    expected = {(k, *(nearest_rank(v, p) for p in (1, 50, 99, 100))) for k, v in groups.items()}
    assert {tuple(r) for r in found.collect()} == expected


def consumption() -> tuple[list, list]:
    """Records with gaps and copies; commits with rewinds, repeats, equal times and an empty partition."""
    pick, records, commits = random.Random(3), [], []
    for partition in (0, 1):
        for offset in pick.sample(range(-5, 400), 150):
            records.append((None, None, "/s:t", partition, offset, T0 + timedelta(seconds=offset + pick.randrange(30))))
    for group in ("a", "b"):
        for partition in (0, 1, 2):
            at = 0
            for i in range(25):
                at = max(at + pick.randrange(-20, 45), 0)
                commits.append((len(commits), group, "/s:t", partition, at, T0 + timedelta(seconds=20 * (i // 2))))
    return records + records[:20], commits + commits[:10]


def per_partition(records, commits):
    offsets = {(r[3], r[4]): r[5] for r in records}
    for group, partition in sorted({(c[1], c[3]) for c in commits}):
        own = sorted({c for c in commits if (c[1], c[3]) == (group, partition)}, key=lambda c: (c[5], c[0]))
        yield group, partition, {o: t for (p, o), t in offsets.items() if p == partition}, own


def test_catch_up_times_match_a_search_for_every_record(spark):
    records, commits = consumption()
    expected = set()
    for group, partition, offsets, own in per_partition(records, commits):
        covers = {o: [c[5] for c in own if c[4] > o] for o in offsets}
        times = [(min(covers[o]) - t) // timedelta(microseconds=1) for o, t in offsets.items() if covers[o]]
        ranks = (nearest_rank(times, 50), nearest_rank(times, 99), max(times)) if times else (None,) * 3
        expected.add((group, "/s:t", partition, len(offsets), len(times), *ranks))
    found = catch_up_times(spark.createDataFrame(records, RECORD_SCHEMA), spark.createDataFrame(commits, COMMITS))
    assert {tuple(r) for r in found.collect()} == expected


def test_reads_match_a_replay_of_every_commit(spark):
    records, commits = consumption()
    expected = set()
    for group, partition, offsets, own in per_partition(records, commits):
        reads = dict.fromkeys(offsets, 0)
        for before, commit in zip([None, *own], own):
            for o in reads:
                reads[o] += o < commit[4] and (before is None or o >= before[4])
        counts = list(reads.values())
        expected.add((
            group, "/s:t", partition, len(counts), counts.count(0), counts.count(1), sum(c > 1 for c in counts), max(counts, default=0)
        ))
    found = reread_counts(spark.createDataFrame(records, RECORD_SCHEMA), spark.createDataFrame(commits, COMMITS)).collect()
    assert {tuple(r) for r in found} == expected
    assert all(r["unread"] + r["read_once"] + r["reread"] == r["records"] for r in found)

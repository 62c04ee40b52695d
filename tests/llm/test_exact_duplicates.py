"""Exact duplicates against a plain grouping, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import exact_duplicates
from tidemark.llm.exact_duplicates import perfect_hash, slots

TEXT = "doc_id long, text string"


def test_perfect_hash_numbers_members_without_gaps():
    words = np.random.default_rng(3).integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    words[1:50] = words[0]
    words[:50, 3] = np.arange(50)
    levels = perfect_hash(words)
    assert sorted(slots(levels, words)) == list(range(5000))
    strangers = slots(levels, words + np.uint64(1))
    assert strangers.min() >= -1 and strangers.max() < 5000


def copies() -> list[tuple]:
    pick = random.Random(4)
    texts = ["", None, " ", "a", "A", "é", "é", "long " * 50_000, *(f"text {i}" for i in range(150))]
    rows = [(i, pick.choice(texts[: pick.choice([3, len(texts)])])) for i in range(700)]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("earlier", ["true", "false", "doc_id < 350", "doc_id % 3 = 0"])
def test_groups_match_a_plain_grouping(spark, monkeypatch, earlier):
    """However the rows are divided into deliveries, and with an index of many small parts."""
    monkeypatch.setattr(exact_duplicates, "PART_DIGESTS", 64)
    monkeypatch.setattr(exact_duplicates, "COMMON_SHARE", 20)
    rows, groups = copies(), defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    docs = spark.createDataFrame(rows, TEXT).withColumn("digest", F.lit(1)).withColumn("size", F.lit("x"))
    found = sorted(map(tuple, exact_duplicates.exact_duplicates(docs, F.expr(earlier)).collect()))
    assert found == sorted((i, max(g), len(g), i == max(g), digest) for digest, g in groups.items() for i in g)


def test_one_row_stays_of_repeated_and_unnamed_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (None, "c")]
    found = exact_duplicates.exact_duplicates(spark.createDataFrame(rows, TEXT), F.col("doc_id").isNull()).collect()
    assert len(found) == 6
    kept = sorted((r["text_sha256"], r["doc_id"]) for r in found if r["kept"])
    assert kept == sorted((hashlib.sha256(t.encode()).hexdigest(), i) for t, i in [("a", 1), ("b", 1), ("c", None)])
    assert exact_duplicates.exact_duplicates(spark.createDataFrame([], TEXT), F.lit(True)).count() == 0

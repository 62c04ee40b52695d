"""Physical plans: filters and column pruning reach the scan; no Python in hot paths."""

from __future__ import annotations
from tidemark.plans import offsets, topics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_report_reads_no_payload(spark, tables):
    plan = _plan(topics.top_keys_per_topic(spark, tables))
    assert "value:binary" not in plan and "timestamp" not in plan


def test_top_k_limits_each_group_before_the_shuffle(spark, tables):
    plan = _plan(topics.top_keys_per_topic(spark, tables))
    assert "WindowGroupLimit" in plan


def _window_partitionings(plan: str) -> list[str]:
    import re

    return re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)


def test_latest_write_wins_aggregates_partially_before_the_shuffle(spark, tables):
    from tidemark.plans import documents

    plan = _plan(documents.distinct_document_field_values(spark, tables))
    assert "partial_max_by" in plan

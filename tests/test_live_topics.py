"""Options for live topics; reading one needs a connector and a broker."""

from __future__ import annotations

import json

import pytest

from tidemark.operators.publishing import publish_live
from tidemark.sources.records import live_topic_options


def test_one_subscription_of_each_kind():
    assert live_topic_options("b:1", topics=["/s:a", "/s:b"])["subscribe"] == "/s:a,/s:b"
    assert live_topic_options("b:1", pattern="/s:.*") == {
        "kafka.bootstrap.servers": "b:1", "subscribePattern": "/s:.*", "startingOffsets": "earliest"
    }
    assigned = live_topic_options("b:1", partitions=[("/s:a", 10), ("/s:b", 0), ("/s:a", 2)], starting_offsets="latest")
    assert json.loads(assigned["assign"]) == {"/s:a": [2, 10], "/s:b": [0]} and assigned["startingOffsets"] == "latest"


def test_assigned_partitions_start_at_their_cursors():
    """A partition without a cursor starts at its earliest record."""
    options = live_topic_options("b:1", partitions=[("t", 0), ("t", 1)], starting_offsets={("t", 1): 42})
    assert json.loads(options["startingOffsets"]) == {"t": {"0": -2, "1": 42}}


@pytest.mark.parametrize("subscription", [{}, {"topics": ["t"], "pattern": "t"}])
def test_a_subscription_must_be_clear(subscription):
    with pytest.raises(ValueError, match="either"):
        live_topic_options("b:1", **subscription)


def test_messages_need_a_topic(spark):
    with pytest.raises(ValueError, match="topic"):
        publish_live(spark.createDataFrame([(b"v",)], "value binary"), "b:1")

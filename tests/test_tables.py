"""Batch ETL: rebalancing keeps rows; writes to new folders refuse existing ones."""

from __future__ import annotations

import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators import tables as etl


@settings(max_examples=5, deadline=None)
@given(st.lists(st.sampled_from(["", " ", "a", "a a", "dup", "dup", "é"]), min_size=0, max_size=40), st.integers(1, 7))
def test_rebalance_keeps_every_row(spark, values, n):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    report = {r.stage: r for r in etl.rebalance_report(spark, df, n).collect()}
    assert report["before"].rows == report["after"].rows == len(values)
    assert report["after"].partitions == n
    assert sorted(r.value for r in df.repartition(n).collect()) == sorted(values)


def test_new_folder_writes_refuse_existing_folders(spark):
    root = (spark.sparkContext.getCheckpointDir() or "").replace("file:", "")
    out = os.path.join(tempfile.mkdtemp(dir=root if os.path.isdir(root) else None), "lines")
    df = spark.createDataFrame([("x",), ("",)], "value string")
    etl.write_new_parquet(df, out)
    before = sorted(os.listdir(out))
    with pytest.raises(Exception):
        etl.write_new_parquet(df, out)
    assert sorted(os.listdir(out)) == before
    etl.append_parquet(df, out + "-appended", times=3)
    assert spark.read.parquet(out + "-appended").count() == 6

"""Whitening against NumPy's eigenvectors, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.whitening import principal_components, whiten

VECTORS = "vec_id long, embedding array<float>"


def grid(vectors: np.ndarray) -> np.ndarray:
    return np.floor(64 * vectors.astype(np.float64)).astype(np.int64) + 1_000_000


def test_components_match_eigenvectors_over_a_wide_range():
    random = np.random.default_rng(1)
    basis = np.linalg.qr(random.normal(size=(15, 15)))[0]
    variances = 10.0 ** -np.arange(15)
    values, vectors = principal_components((basis * variances) @ basis.T)
    assert np.allclose(values[:10], variances[:10], rtol=1e-5)
    assert np.allclose(np.abs(np.sum(vectors[:, :8] * basis[:, :8], axis=0)), 1, atol=1e-7)
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-12)


def test_whitened_vectors_match_numpy(spark):
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(300, 7)) @ random.normal(size=(7, 7))).astype(np.float32)
    vectors[5] = vectors[6]
    odd = [None, [], [1.0, None] + [0.0] * 5, [float("nan")] * 7, [float("inf")] * 7, [1e38] * 7, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, VECTORS).withColumn("vector", F.lit("x")).withColumn("component", F.lit(9))
    found = whiten(table.repartition(5), components=5).toPandas()
    assert sorted(found["vec_id"].unique()) == list(range(300)) and len(found) == 1500

    x = grid(vectors)
    centred = x - x.sum(axis=0) / 300
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    values, directions = values[::-1], directions[:, ::-1]
    expected = (centred @ directions / np.sqrt(values))[:, :5]
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    one = found[found["vec_id"] == 5]
    assert np.allclose(one.sort_values("component")["explained"], values[:5] / values.sum(), rtol=1e-9)
    assert set(one["deviation"]) == {int(((300 * x[5] - x.sum(axis=0)) ** 2).sum())}
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, VECTORS)).count() == 0
    line = [(i, [float(i), 2.0 * i, 5.0]) for i in range(4)]
    assert {r["component"] for r in whiten(spark.createDataFrame(line, VECTORS)).collect()} == {1}


def test_huge_entries_do_not_overflow(spark):
    rows = [(i, [4e9 * (i % 2), 1e6 * i]) for i in range(40)]
    found = whiten(spark.createDataFrame(rows, VECTORS)).collect()
    assert all(r["deviation"] is None for r in found) and len(found) == 80

"""Whitening of embeddings: uncorrelated components of variance one.

Entries are first put on a grid of 1/64, as whole numbers.  Sums over all
vectors are then exact and do not depend on how the rows are spread over tasks.
Every task adds up its own rows; only matrices of the size of the embedding's
dimension travel.

The centred scatter matrix is factored by a pivoted Cholesky decomposition,
and one-sided Jacobi rotations make the columns of that triangular factor
orthogonal.  Their squared norms are the eigenvalues and the normalised columns
the components, with small eigenvalues as accurate as large ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRID, SHIFT = 64, 1_000_000

#: Rows that a task multiplies at a time.
BLOCK_ROWS = 4096

#: Entries beyond this magnitude do not fit the grid; their vectors are left out like those that are not finite.
GREATEST_ENTRY = 2.0**33


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is there and has only finite entries that fit the grid."""

    def fits(entry: Column) -> Column:
        return F.coalesce(~F.isnan(entry) & (F.abs(entry) <= GREATEST_ENTRY), F.lit(False))

    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(column, fits))


def _grid(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as a matrix of whole numbers."""
    column = batch.column("vector")
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(entries.reshape(len(column), -1) * GRID).astype(np.int64) + SHIFT


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy("row", "column").agg(F.sum("value").alias("value"))


def _matrix_rows(total: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    if total is not None:
        row, column = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total.reshape(-1))], ["row", "column", "value"])


def _collected(parts: DataFrame, shape: tuple[int, int], dtype=np.float64) -> np.ndarray:
    """A summed matrix; its size depends on the dimension only."""
    out = np.zeros(shape, dtype=dtype)
    for row, column, value in _summed(parts).collect():
        out[row, column] = value
    return out


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for block in _blocks(batches):
        part = _grid(block).sum(axis=0, keepdims=True)
        total = part if total is None else total + part
    yield from _matrix_rows(total)


def _products(transform):
    """Sums of the products of all pairs of columns of ``transform(grid vectors)``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches):
            rows = transform(_grid(block))
            part = rows.T @ rows
            total = part if total is None else total + part
        yield from _matrix_rows(total)

    return run


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """G with G Gᵀ = ``matrix``, one column per pivot; pivots that are only rounding errors end it."""
    rest, columns = matrix.astype(np.float64), []
    least = np.finfo(np.float64).eps * len(matrix) * max(rest.diagonal().max(initial=0), 0)
    left = np.ones(len(matrix), dtype=bool)
    while left.any():
        pivot = int(np.argmax(np.where(left, rest.diagonal(), -np.inf)))
        if rest[pivot, pivot] <= least:
            break
        column = np.where(left, rest[:, pivot], 0) / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        left[pivot] = False
        columns.append(column)
    return np.array(columns).reshape(-1, len(matrix)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to double precision.

    In each step of a sweep every column meets one other, as in a round-robin
    tournament, so that a step rotates half as many pairs as there are columns at once.
    """
    columns = factor.T.copy()
    seats = np.arange(len(columns) + len(columns) % 2)
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(len(seats) - 1):
            a, b = seats[: len(seats) // 2], seats[: len(seats) // 2 - 1 : -1]
            real = (a < len(columns)) & (b < len(columns))
            a, b = a[real], b[real]
            x, y = columns[a], columns[b]
            xx, yy, xy = (np.einsum("ij,ij->i", p, q) for p, q in ((x, x), (y, y), (x, y)))
            cosine = np.abs(xy) / np.maximum(np.sqrt(xx * yy), np.finfo(np.float64).tiny)
            largest = max(largest, cosine.max(initial=0))
            turn = cosine > 1e-16
            zeta = (yy - xx) / (2 * np.where(turn, xy, 1))
            tangent = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)[:, None]
            cos = 1 / np.hypot(1, tangent)
            columns[a], columns[b] = cos * (x - tangent * y), cos * (tangent * x + y)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if largest < np.finfo(np.float64).eps * np.sqrt(columns.shape[1]):
            break
    return columns.T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues in falling order and their unit eigenvectors as columns."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    norms = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norms, kind="stable")
    order = order[norms[order] > 0]
    return norms[order] ** 2, columns[:, order] / norms[order]


def _centred(grid: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - S without overflow: in Python's integers where 64 bits might not do."""
    if float(np.abs(grid).max(initial=0)) * n >= 2.0**61:
        grid, sums = grid.astype(object), sums.astype(object)
    return grid * n - sums


def _exact_sum_of_squares(rows: np.ndarray) -> list[int | None]:
    """Per row, the sum of squares as a 64-bit number; null where it does not fit one."""
    if len(rows) and float(np.abs(rows).max()) ** 2 * rows.shape[1] < 2.0**63:
        return (rows * rows).sum(axis=1).tolist()
    exact = (sum(value * value for value in row) for row in rows.tolist())
    return [value if value < 1 << 63 else None for value in exact]


def _whitened(n: int, sums: np.ndarray, weights: np.ndarray, explained: np.ndarray, identity_error: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = weights.shape[1]
        for block in _blocks(batches):
            centred = _centred(_grid(block), n, sums)
            ids = block.column("vec_id").take(pa.array(np.repeat(np.arange(block.num_rows), count)))
            deviation = pa.array(_exact_sum_of_squares(centred), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), block.num_rows)),
                    pa.array(np.full(len(ids), n)),
                    deviation.take(pa.array(np.repeat(np.arange(block.num_rows), count))),
                    pa.array(((centred / n).astype(np.float64) @ weights).reshape(-1)),
                    pa.array(np.tile(explained, block.num_rows)),
                    pa.array(np.full(len(ids), identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return run


def whiten(vectors: DataFrame, components: int = 32, column: str = "embedding") -> DataFrame:
    """Project vectors on their principal components, each scaled to variance one.

    Takes ``vec_id`` and the vector column; other columns are ignored.  Vectors
    that are null or empty, or hold null, non-finite or huge entries, are left
    out, and so are those whose length is not the most frequent one (the
    greater one of equally frequent).  All others are fitted and projected.

    Returns a row per vector and component, up to ``components``: ``vec_id``,
    ``component`` (1 has the greatest variance), ``n`` (vectors fitted),
    ``deviation`` (sum of squares of n * x - S for the grid vector x and the sum
    S of all; null beyond 64 bits), ``whitened``, ``explained`` (share of the
    total variance) and ``identity_error`` (how far the covariance of the
    result is from the identity).  Directions without variance have no
    component: equal vectors, a single one or none give an empty result.
    Repeated rows count as often as they occur.
    """
    usable = usable_vectors(vectors, column).select("vec_id", F.col(column).alias("vector"))
    id_type = usable.schema["vec_id"].dataType.simpleString()
    schema = (
        f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    lengths = usable.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], schema)
    length, n = most
    usable = usable.where(F.size("vector") == length)
    only_vectors = usable.select("vector")

    parts = "row long, column long, value"
    sums = _collected(only_vectors.mapInArrow(_sums, f"{parts} long"), (1, length), np.int64)[0]
    middle = np.array([round(Fraction(int(s), n)) for s in sums])
    near = _collected(
        only_vectors.mapInArrow(_products(lambda x: (x - middle).astype(np.float64)), f"{parts} double"), (length, length)
    )
    offset = np.array([float(Fraction(int(s), n) - int(m)) for s, m in zip(sums, middle)])
    covariance = near / n - np.outer(offset, offset)
    variances, directions = principal_components(covariance)
    variances, directions = variances[:components], directions[:, :components]
    if not len(variances):
        return vectors.sparkSession.createDataFrame([], schema)

    weights = directions / np.sqrt(variances)
    again = only_vectors.mapInArrow(_products(lambda x: (_centred(x, n, sums) / n).astype(np.float64) @ weights), f"{parts} double")
    identity_error = np.abs(_collected(again, (len(variances),) * 2) / n - np.eye(len(variances))).max()
    explained = variances / np.trace(covariance)
    return usable.mapInArrow(_whitened(n, sums, weights, explained, float(identity_error)), schema)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 32 strongest components of all embeddings."""
    return whiten(spark.read.parquet(f"{tables}/embeddings.parquet"))

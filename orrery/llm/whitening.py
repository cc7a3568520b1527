"""Whitening of embeddings with leading eigenvectors found by Jacobi-Davidson.

The covariance matrix is never formed. Every product with it is one pass over the
vectors: each task multiplies its centred vectors, and only sums of the size of the
factor travel. A search space grows by corrections of its best eigenvectors. A
correction solves the eigenvector's equation in the space orthogonal to it, by some
steps of MINRES, for all open eigenvectors in the same passes. Eigenvectors are
locked once their residuals have shrunk to rounding errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir

INNER, SPARE, SPACE = 4, 4, 6  # MINRES steps; eigenvectors sought beside the wanted; blocks in a full search space
ROUNDS = 300  # far more than any spectrum has needed

Product = Callable[[np.ndarray], np.ndarray]


class Eigen(NamedTuple):
    values: np.ndarray  # falling
    vectors: np.ndarray  # one column for each value


def orthonormal(new: np.ndarray, old: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns of ``new`` add to those of ``old``."""
    for _ in range(2):  # once more, for what rounding leaves of the old directions
        new = new - old @ (old.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-10 * max(size.max(initial=0), 1e-300)]
    return new


def minres(apply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column, after some steps of MINRES."""
    size = np.linalg.norm(right, axis=0)
    here, before = right / np.maximum(size, 1e-300), np.zeros_like(right)
    width = np.zeros(right.shape[1])
    cosine, sine = np.ones((2, len(width))), np.zeros((2, len(width)))  # of the last rotation and the one before
    path = np.zeros((2, *right.shape))
    solution, rest = np.zeros_like(right), size.copy()
    for _ in range(steps):
        image = apply(here) - before * width
        middle = (here * image).sum(axis=0)
        image = image - here * middle
        following = np.linalg.norm(image, axis=0)
        # The new column of the tridiagonal matrix, turned by the two earlier rotations.
        far, near = sine[1] * width, cosine[1] * width
        near, corner = cosine[0] * near + sine[0] * middle, cosine[0] * middle - sine[0] * near
        length = np.maximum(np.hypot(corner, following), 1e-300)
        cosine, sine = np.stack((corner / length, cosine[0])), np.stack((following / length, sine[0]))
        path = np.stack(((here - path[0] * near - path[1] * far) / length, path[0]))
        solution = solution + path[0] * (cosine[0] * rest)
        rest = -sine[0] * rest
        before, here, width = here, image / np.maximum(following, 1e-300), following
    return solution


def leading_eigenvectors(product: Product, size: int, wanted: int, seed: int = 7) -> Eigen:
    """The largest eigenvalues of a symmetric matrix known by its products, and their unit eigenvectors.

    ``size`` is the matrix's; if it is below ``wanted``, all are returned. Among equal
    eigenvalues any orthogonal eigenvectors may come.
    """
    wanted, block = min(wanted, size), min(size, wanted + SPARE)
    space = orthonormal(np.random.default_rng(seed).standard_normal((size, block)), np.zeros((size, 0)))
    image = product(space)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    for _ in range(ROUNDS):
        small = space.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        residual = image - space * ritz
        residual -= locked @ (locked.T @ residual)
        exact = 2 * (size + 64) * np.finfo(float).eps * max(ritz.max(initial=0), values.max(initial=0))
        settled = np.linalg.norm(residual, axis=0) <= exact
        if locked.shape[1] + space.shape[1] == size:
            settled[:] = True  # nothing lies outside the search space
        done = min(wanted - len(values), int(np.argmin(np.append(settled, False))))
        locked, values = np.hstack((locked, space[:, :done])), np.append(values, ritz[:done])
        if len(values) == wanted:
            return Eigen(values, locked)
        space, image, ritz, residual = space[:, done:], image[:, done:], ritz[done:], residual[:, done:]
        if space.shape[1] > SPACE * block:
            space, image = space[:, :2 * block], image[:, :2 * block]
        shift = ritz[:wanted - len(values) + SPARE]
        near = np.hstack((locked, space[:, :len(shift)]))

        def projected(t: np.ndarray) -> np.ndarray:
            t = t - near @ (near.T @ t)
            t = product(t) - t * shift
            return t - near @ (near.T @ t)

        change = minres(projected, -residual[:, :len(shift)], min(INNER, size - near.shape[1]))
        new = orthonormal(change / np.maximum(np.linalg.norm(change, axis=0), 1e-300), np.hstack((locked, space)))
        space, image = np.hstack((space, new)), np.hstack((image, product(new)))
    raise ArithmeticError(f"{wanted - len(values)} eigenvectors did not settle")


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _total(vectors: DataFrame, groups: int, kind: type, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors; at most ``groups`` partial sums reach the driver."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sums := [part(_matrix(batch.column(0))) for batch in batches if batch.num_rows]:
            yield pa.record_batch({"total": [sum(sums).tobytes()]})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sums := [np.frombuffer(total, kind) for batch in batches for total in batch.column(0).to_pylist()]:
            yield pa.record_batch({"total": [sum(sums).tobytes()]})

    found = vectors.mapInArrow(parts, "total binary").repartition(groups).mapInArrow(added, "total binary")
    return sum(np.frombuffer(row.total, kind) for row in found.collect())


def _squares(whole: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row of integers."""
    if whole.size and float(np.abs(whole).max()) ** 2 * whole.shape[1] >= 2**62:
        return pa.array([Decimal(sum(v * v for v in row)) for row in whole.tolist()], pa.decimal128(38, 0))
    return pa.array((whole * whole).sum(axis=1)).cast(pa.decimal128(38, 0))


def whiten(rows: DataFrame, vector: str, wanted: int = 8) -> DataFrame:
    """Project integer vectors on their leading principal components, each scaled to variance 1.

    ``vector`` is a column of arrays of integers below 2**40. All columns stay. New ones are
    ``n``, the number of vectors; ``deviation``, the sum over dimensions of (n * x - total)
    squared, exactly; ``whitened`` and ``explained``, one entry for each component with its
    coordinate and its share of the variance; and ``identity_error``, the largest difference
    between the covariance of all whitened vectors and the identity. Columns of these names
    are replaced.

    Rows whose vector is NULL, empty or holds NULL are left out, and so are those whose
    vector is of another length than most (of equally frequent lengths, the longest counts).
    Components without variance are left out: vectors that are all equal have none. The rows
    are written to the checkpoint folder once, and every pass reads only their vectors.
    """
    spark = rows.sparkSession
    path = run_dir(spark, "whitening")
    whole = F.col(vector).cast("array<long>")
    rows.withColumn(vector, whole).where((F.size(vector) > 0) & ~F.exists(vector, F.isnull)).write.parquet(path)
    written = spark.read.parquet(path)
    length = written.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = (length["size"], length["count"]) if length else (0, 0)
    written = written.where(F.size(vector) == size)
    vectors = written.select(vector)
    groups = isqrt(vectors.rdd.getNumPartitions()) + 1

    if n:
        total = _total(vectors, groups, np.int64, lambda x: x.sum(axis=0))
        mean = total / n

        def product(factor: np.ndarray) -> np.ndarray:
            def part(x: np.ndarray) -> np.ndarray:
                centred = x - mean
                return centred.T @ (centred @ factor)
            return _total(vectors, groups, np.float64, lambda x: part(x).ravel()).reshape(factor.shape) / n

        found = leading_eigenvectors(product, size, wanted)
        varied = found.values > 1e-12 * max(found.values[0], 1.0)
        values = found.values[varied]
        factor = found.vectors[:, varied] / np.sqrt(values)

        def moments(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            out = centred @ factor
            return np.append(out.T @ out, np.square(centred).sum())

        *products, variance = _total(vectors, groups, np.float64, moments) / n
        error = float(np.abs(np.reshape(products, (len(values), len(values))) - np.eye(len(values))).max(initial=0))
        explained = (values / variance).tolist()
    else:
        total = mean = np.zeros(0)
        factor, explained, error = np.zeros((0, 0)), [], 0.0

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def projected(arrays: pa.Array) -> pa.Array:
        x = _matrix(arrays)
        out = (x - mean) @ factor
        places = np.arange(len(x) + 1, dtype=np.int32) * factor.shape[1]
        return pa.StructArray.from_arrays([_squares(x * n - total), pa.ListArray.from_arrays(places, out.ravel())],
                                          ["deviation", "whitened"])

    return (written.withColumn("_projected", projected(F.col(vector))).withColumns({
        "n": F.lit(n).cast("long"), "deviation": F.col("_projected.deviation"), "whitened": F.col("_projected.whitened"),
        "explained": F.array(*map(F.lit, explained)).cast("array<double>"), "identity_error": F.lit(error)}).drop("_projected"))

"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors, as the rows of a tall matrix C, are made orthonormal in a
few passes. A pass sums the Gram matrix of the rows over all partitions, takes
its Cholesky factor R, and the next one solves the rows against it. The first
Gram matrix may be too ill-conditioned to factorise, so a small multiple of the
identity is added to it; the later passes make up for that. The product of the
factors is the R of C = QR, whose singular vectors are the components. So small
variances are not lost, as they would be in a covariance matrix alone.

Only sums as large as the square of the dimension leave the partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Passes: a shifted one, one that mends the shift, one that mends what rounding left.
PASSES = 3
#: Components whose deviation is below this share of the first one's are rounding errors.
SMALLEST = 1e-11


@dataclass
class Whitening:
    """``n`` vectors with their sums by dimension, and the components in order of variance.

    ``matrix`` turns centred vectors into whitened ones. ``explained`` is each
    component's share of the variance. ``identity_error`` is the largest entry
    of the whitened vectors' covariance minus the identity.
    """

    n: int
    sums: list
    matrix: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, vectors: pa.ListArray) -> np.ndarray:
        """Rows minus the mean; the mean's whole part goes first, so that whole numbers lose nothing."""
        whole = [round(s / self.n) for s in self.sums]
        rest = np.array([(s - self.n * w) / self.n for s, w in zip(self.sums, whole)])
        return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, rest.size) - np.array(whole) - rest


def sound(vector: Column) -> Column:
    """Whether a vector is not null and holds neither nulls nor non-finite values."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def solved(rows: np.ndarray, r: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``r``, column by column."""
    q = np.empty(rows.shape, order="F")
    for j in range(r.shape[0]):
        q[:, j] = (rows[:, j] - q[:, :j] @ r[:j, j]) / r[j, j]
    return q


def gram(vectors: DataFrame, size: int, of: Callable[[pa.ListArray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the products of each two of the ``size`` columns that ``of`` makes."""
    upper = np.triu_indices(size)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = of(batch.column(0))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(upper[0].size)), pa.array(total[upper])], ["entry", "value"])

    found = vectors.mapInArrow(partial, "entry long, value double").groupBy("entry").agg(F.sum("value").alias("value"))
    half = np.zeros((size, size))
    for entry, value in found.collect():
        half[upper[0][entry], upper[1][entry]] = value
    return half + np.triu(half, 1).T


def factor(matrix: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """Upper Cholesky factor, of the shifted matrix if asked for or if there is no other."""
    size = matrix.shape[0]
    shift = np.finfo(float).eps * np.linalg.norm(matrix, 2) * np.eye(size)
    if not shifted:
        try:
            return np.linalg.cholesky(matrix).T
        except np.linalg.LinAlgError:
            return np.linalg.cholesky(matrix + 11 * size * shift).T
    # The known bound for rounding grows with n; far less is needed, and a larger shift costs accuracy.
    return np.linalg.cholesky(matrix + min(11 * size * (n + size + 1), 1e10) * shift).T


def fit(rows: DataFrame, vector_col: str, components: int = 32) -> Whitening | None:
    """Up to ``components`` components of all vectors in ``rows``; None without any vector.

    Vectors that are null or hold null or non-finite values take no part, nor do
    those of another length than most (of the greatest such length, if tied).
    Repeated rows count each time. Dimensions that do not vary, or depend on
    others, give no components of their own, so that there may be fewer.
    """
    vectors = rows.select(F.col(vector_col).alias("v")).where(sound(F.col("v")) & (F.size("v") > 0))
    sums = (vectors.select(F.size("v").alias("size"), F.posexplode("v").alias("at", "x")).groupBy("size", "at")
            .agg(F.count("x").alias("n"), F.sum("x").alias("total")).collect())
    if not sums:
        return None
    n, size = max((r.n, r["size"]) for r in sums)
    totals = [r.total for r in sorted((r for r in sums if r["size"] == size), key=lambda r: r.at)]
    vectors = vectors.where(F.size("v") == size)
    found = Whitening(n, totals, np.empty((size, 0)), np.empty(0))
    factors: list[np.ndarray] = []

    def orthogonal(part: pa.ListArray) -> np.ndarray:
        rows = found.centred(part)
        for r in factors:
            rows = solved(rows, r)
        return rows

    for i in range(PASSES):
        products = gram(vectors, size, orthogonal)
        if not products.any():  # all vectors are the same
            return found
        factors.append(factor(products, n, shifted=i == 0))
    _, deviation, axes = np.linalg.svd(np.linalg.multi_dot(factors[::-1]))
    k = min(components, int((deviation > SMALLEST * deviation[0]).sum()))
    found.explained = (deviation ** 2 / (deviation ** 2).sum())[:k]
    found.matrix = axes[:k].T / deviation[:k] * np.sqrt(n)
    covariance = gram(vectors, k, lambda part: found.centred(part) @ found.matrix) / n
    found.identity_error = float(np.abs(covariance - np.eye(k)).max())
    return found


def whiten(rows: DataFrame, vector_col: str, fitted: Whitening, to: str = "whitened") -> DataFrame:
    """``rows`` with a column ``to``: the vector's place along each component, each of variance 1.

    Null for vectors that :func:`fit` leaves out. All rows and other columns
    stay; a column already called ``to`` is replaced.
    """
    size, k = fitted.matrix.shape

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        known = vectors.is_valid()
        places = fitted.centred(vectors.filter(known)) @ fitted.matrix
        ends = np.concatenate([[0], np.cumsum(known.to_numpy(zero_copy_only=False))]) * k
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(places.ravel()), mask=pa.compute.invert(known))

    vector = F.col(vector_col)
    return rows.withColumn(to, project(F.when(sound(vector) & (F.size(vector) == size), vector)))

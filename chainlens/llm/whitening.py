"""Whiten vectors: turn and scale them so that their components are uncorrelated, with variance 1."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors whose bits are counted together.
GROUP_ROWS = 1 << 15
#: Directions with a smaller share of the largest variance are lost in rounding and left out.
LEAST_VARIANCE = 1e-14


def fixed_point(vector: Column, scale: int = 1024, shift: int = 100_000) -> Column:
    """floor(scale * x) + shift of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + shift))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
    return out


def _exact(numbers: np.ndarray, largest: int) -> np.ndarray:
    """The numbers as they are, or as Python integers where results up to ``largest`` need more than 64 bits."""
    return numbers if largest < 1 << 62 else numbers.astype(object)


def scatter(rows: np.ndarray) -> np.ndarray:
    """The exact sums of products of each two columns, as Python integers.

    Each column is shifted to start at 0 and cut into bit planes, 64 rows to a word. The AND of two
    planes has a bit for each row that both hold; these counts, weighted by the places of both bits,
    add up to the product of the columns.
    """
    n, width = rows.shape
    low = rows.min(0).astype(object)
    shifted = (rows - rows.min(0)).astype(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.stack([shifted.T >> np.uint64(bit) & np.uint64(1) for bit in range(bits)], axis=1).astype(np.uint8)
    planes = np.pad(planes.reshape(width * bits, n), ((0, 0), (0, -n % 64)))
    packed = np.ascontiguousarray(np.packbits(planes, axis=1)).view(np.uint64)
    weights = _exact(1 << np.arange(bits), n << 2 * bits)
    sums = (np.bitwise_count(packed).sum(1, dtype=np.int64).reshape(width, bits) @ weights).astype(object)
    products = np.zeros((width, width), object)
    for i in range(width):
        later = packed[i * bits :]
        for plane, weight in zip(later[:bits], weights):
            common = np.bitwise_count(plane & later).sum(1, dtype=np.int64).reshape(-1, bits)
            products[i, i:] += (common @ weights * weight).astype(object)
    products = np.triu(products) + np.triu(products, 1).T
    return products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def _sum_products(width: int):
    """A task's sums of products, with a column of ones before the others for their sums and number."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), GROUP_ROWS):
                rows = _matrix(batch.column(0)[at : at + GROUP_ROWS], width)
                found = scatter(np.hstack([np.ones((len(rows), 1), np.int64), rows]))
                total = found if total is None else total + found
        if total is not None:
            i, j = np.triu_indices(width + 1)
            values = pa.array([str(value) for value in total[i, j]]).cast(pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), values], ["i", "j", "product"])

    return add


class Whitening(NamedTuple):
    """How to whiten: the number and sums of the vectors it was fitted on, and a direction for each component.

    ``variances`` fall; ``explained`` are their shares of the total variance.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, vector: Column) -> Column:
        """A struct of whitened, the components, and deviation, the sum of (count * x - sum)**2, which is exact."""
        width = len(self.sums)

        def each(column: pa.Array) -> pa.Array:
            rows = _matrix(column, width)
            most = max(int(np.abs(rows).max(initial=0)) * self.count, *map(abs, self.sums))
            away = _exact(rows, 2 * most) * self.count - (self.sums if 2 * most >> 62 else self.sums.astype(np.int64))
            largest = int(np.abs(away).max(initial=0))
            deviation = (_exact(away, width * largest**2) ** 2).sum(1)
            whitened = (away / self.count).astype(float) @ self.directions / np.sqrt(self.variances)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(whitened.ravel()), whitened.shape[1]).cast(pa.list_(pa.float64()))
            exact = pa.array([str(value) for value in deviation], pa.string()).cast(pa.decimal128(38, 0))
            return pa.StructArray.from_arrays([exact, lists], ["deviation", "whitened"])

        return F.arrow_udf(each, "deviation decimal(38,0), whitened array<double>")(vector)


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Fit up to ``components`` directions of the largest variance on all vectors of whole numbers.

    Nulls take no part, and shorter vectors are filled up with zeros. The covariances are centred as whole
    numbers, so nothing is lost however far the vectors lie from zero. Only the sums of products, one for
    each two dimensions, come to the driver. Returns None if there are no vectors or they are all equal.
    """
    vectors = vectors.select(column).where(F.col(column).isNotNull())
    width = vectors.agg(F.max(F.size(column))).first()[0]
    if not width:
        return None
    sums = vectors.mapInArrow(_sum_products(width), "i long, j long, product decimal(38,0)").groupBy("i", "j").agg(F.sum("product").alias("product"))
    products = np.zeros((width + 1, width + 1), object)
    for row in sums.collect():
        products[row.i, row.j] = products[row.j, row.i] = int(row.product)
    count, sums = products[0, 0], products[0, 1:]
    centred = count * products[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / count**2).astype(float)
    variances, directions = np.linalg.eigh(covariance)
    kept = [at for at in reversed(range(width)) if variances[at] > LEAST_VARIANCE * variances[-1]][:components]
    if not kept or variances[-1] <= 0:
        return None
    total = sum(centred.diagonal()) / count**2
    return Whitening(count, sums, directions[:, kept], variances[kept], variances[kept] / total)


def identity_error(rows: DataFrame, whitened: str, components: int) -> float:
    """How far the covariance of a few whitened components is from the identity, in its worst entry."""
    part = lambda i: F.get(whitened, F.lit(i))
    pairs = combinations_with_replacement(range(components), 2)
    errors = [F.abs(F.covar_pop(part(i), part(j)) - int(i == j)) for i, j in pairs]
    return rows.agg(F.array_max(F.array(*errors))).first()[0]

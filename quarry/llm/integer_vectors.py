"""Vectors as integers: exact products, and sums of groups that tasks add up apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS = "part int, n long, sums array<long>"


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int, *keep: str) -> DataFrame:
    """``vec_id``, ``numbers`` (each component times ``scale``, rounded down) and the columns ``keep``.

    Vectors that are null or hold a null or non-finite component are left out.
    So are huge ones, whose squared distances could exceed 64 bits: the limit is
    2^27 for scaled components of vectors with 64 of them.
    """
    parts = F.col(vector_col).cast("array<double>")
    limit = F.sqrt(F.lit(2.0 ** 60) / F.greatest(F.size(parts), F.lit(1))) / scale
    usable = F.forall(parts, lambda x: x.isNotNull() & (F.abs(x) < limit))
    return vectors.where(usable).select(
        F.col(id_col).alias("vec_id"), F.transform(parts, lambda x: F.floor(x * scale).cast("int")).alias("numbers"), *keep)


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of ``width`` numbers as rows of 64-bit integers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Parts of ``bits`` bits whose shifted sum is ``numbers``, the lowest first; the last has the sign."""
    out = []
    while np.abs(numbers).max(initial=0) >= 1 << bits:
        out.append((numbers & (1 << bits) - 1).astype(np.float64))
        numbers = numbers >> bits
    return [*out, numbers.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of every row of ``a`` with every row of ``b``.

    Matrix products of doubles are fast, and exact below 2^53. Limbs are short
    enough for that; their products are shifted and added as integers.
    """
    bits = (53 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    others = limbs(b, bits)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(others):
            total += (x @ y.T).astype(np.int64) << bits * (i + j)
    return total


class GroupSums:
    """Rows and component sums of numbered groups, added up over a task's batches."""

    def __init__(self, groups: int, width: int):
        self.n = np.zeros(groups, np.int64)
        self.sums = np.zeros((groups, width), np.int64)

    def add(self, group: np.ndarray, numbers: np.ndarray) -> None:
        groups, width = self.sums.shape
        self.n += np.bincount(group, minlength=groups)
        places = group[:, None] * width + np.arange(width)
        # Sums of one batch are far below 2^53, so doubles hold them exactly.
        self.sums += np.bincount(places.ravel(), numbers.ravel(), groups * width).astype(np.int64).reshape(groups, width)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """One row for each group that has rows."""
        used = np.flatnonzero(self.n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(self.n[used]), lists(self.sums[used])], ["part", "n", "sums"])


def new_means(partial: DataFrame, means: np.ndarray) -> np.ndarray:
    """``means`` with each group's sum divided by its rows, rounded down; groups without rows keep theirs.

    ``partial`` holds what tasks yield from :class:`GroupSums`; a row per group
    reaches the driver.
    """
    sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(means.shape[1])])
    means = means.copy()
    for row in partial.groupBy("part").agg(F.sum("n").alias("n"), sums.alias("sums")).collect():
        means[row.part] = np.array(row.sums, np.int64) // row.n
    return means


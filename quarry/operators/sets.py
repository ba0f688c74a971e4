"""Set operations and ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import row_index


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenate by column name; duplicates stay."""
    return a.unionByName(b)


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows found in both."""
    return a.intersect(b)


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` equal to no row of ``b``; copies in ``a`` of kept rows all stay.

    Equality is null-safe on every column.
    """
    cond = None
    for c in a.columns:
        eq = a[c].eqNullSafe(b[c])
        cond = eq if cond is None else cond & eq
    return a.join(b, cond, "left_anti")


def zip_rows(a: DataFrame, b: DataFrame, order_a: Sequence[Column | str],
             order_b: Sequence[Column | str], position: str = "position") -> DataFrame:
    """Pair the i-th row of ``a`` with the i-th row of ``b`` (1-based ``position``).

    Unequal lengths are an error, and the result is then empty.
    """
    ia = row_index(a, list(order_a), "_i", total="_na")
    ib = row_index(b, list(order_b), "_i", total="_nb")
    joined = ia.join(ib, "_i", "inner")
    return joined.where(F.col("_na") == F.col("_nb")).withColumn(
        position, (F.col("_i") + 1).cast("int")
    ).drop("_i", "_na", "_nb")


def sort_by(df: DataFrame, *order: Column | str) -> DataFrame:
    """Total sort (range-partitioned, so it scales out)."""
    return df.orderBy(*order)


def first_rows(df: DataFrame, n: int, order: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable only with an order."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """The ``k`` first rows in ``order``: each task keeps its own top k before merging."""
    return df.orderBy(*order).limit(k)


def sort_within_buckets(df: DataFrame, bucket: str, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``(bucket, *order)`` and sort each partition.

    Written with ``partitionBy(bucket)``, each bucket folder holds files that
    are sorted and cover consecutive ranges, so a large bucket is written by
    several tasks instead of one.
    """
    return df.repartitionByRange(bucket, *order).sortWithinPartitions(bucket, *order)

"""Keyed and whole-table aggregation.

All of these plan as a partial aggregate before the shuffle and a final one
after it, so a hot key costs one partial row per map task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def reduce_by_key(df: DataFrame, keys: Sequence[str], sums: Mapping[str, Column | str]) -> DataFrame:
    """Keyed sums of one or several measures."""
    aggs = [F.sum(c).alias(name) for name, c in sums.items()]
    return df.groupBy(*keys).agg(*aggs)


def group_values(df: DataFrame, key: Column | str, value: str, name: str = "values") -> DataFrame:
    """The sorted values of each key or computed key (one array per key)."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name))


def two_level_aggregate(df: DataFrame, keys: Sequence[str], slice_col: str, value: str,
                        zero: int = 0, name: str = "value") -> DataFrame:
    """Max of ``value`` within each slice (at least ``zero``), then the sum over slices."""
    per_slice = df.groupBy(*keys, slice_col).agg(F.greatest(F.lit(zero), F.max(value)).alias("_m"))
    return per_slice.groupBy(*keys).agg(F.sum("_m").cast("bigint").alias(name))


def integer_mean(df: DataFrame, keys: Sequence[str], value: str, name: str = "mean") -> DataFrame:
    """Sum divided by count, truncated toward zero; NULLs skipped, empty input NULL."""
    return df.groupBy(*keys).agg(
        F.when(F.count(value) > 0, F.expr(f"sum({value}) div count({value})")).alias(name)
    )


def geometric_mean(value: Column) -> Column:
    """Aggregate: n-th root of the product of n values, computed in logs.

    NULL when any value is negative, 0 when any is zero (and none negative).
    """
    negatives = F.count_if(value < 0)
    zeros = F.count_if(value == 0)
    logs = F.avg(F.when(value > 0, F.ln(value.cast("double"))))
    return (
        F.when(negatives > 0, F.lit(None).cast("double"))
        .when(zeros > 0, F.lit(0.0))
        .otherwise(F.exp(logs))
    )


def totals(df: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
    """Whole-table aggregates in one pass."""
    return df.agg(*[c.alias(name) for name, c in aggs.items()])


def count_by(df: DataFrame, columns: Sequence[str], name: str = "count") -> DataFrame:
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*columns) if columns else df).distinct()


def observe_totals(df: DataFrame, name: str, metrics: Mapping[str, Column]) -> tuple[DataFrame, Observation]:
    """Attach metrics gathered while ``df`` is computed by whatever action runs it.

    Returns the observed frame and the :class:`Observation` whose ``get``
    gives the values once that action has finished.
    """
    obs = Observation(name)
    return df.observe(obs, *[c.alias(k) for k, c in metrics.items()]), obs

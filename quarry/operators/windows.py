"""Ranking, successor and running-total operators.

Window functions partition by their key, so a key holding a large share of the
rows lands in one task. The running total therefore comes in a blocked form
that spreads a hot key over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import row_index


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, with a 1-based rank.

    ``order`` should end in a unique column so ties are repeatable. Spark
    applies the limit per group before the shuffle as well as after it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def rank_all(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Global 1-based position in ``order`` (equal values get different ranks).

    Use only on small, already aggregated tables: an unpartitioned window runs
    in one task. :func:`quarry.operators.relational.row_index` is the
    distributed form.
    """
    return df.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def rank_distributed(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Global 1-based position in ``order`` for tables of any size."""
    return row_index(df, list(order), "_i").withColumn(rank, (F.col("_i") + 1).cast("int")).drop("_i")


def adjacent_pairs(df: DataFrame, key: str, order: Sequence[str], value: str,
                   names: tuple[str, str], keep_last: bool = False) -> DataFrame:
    """Each row's ``value`` with the next row's in its group.

    ``order`` should end in a unique column. The last row of a group gives no
    pair, or with ``keep_last`` one whose second value is NULL. One shuffle by
    ``key``; a group is sorted in one task, which spills if it is large.
    """
    following = Window.partitionBy(key).orderBy(*order)
    pairs = df.select(key, F.col(value).alias(names[0]), F.lead(value).over(following).alias(names[1]),
                      F.lead(F.lit(True)).over(following).alias("_more"))
    return (pairs if keep_last else pairs.where("_more")).drop("_more")


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str,
                  seed: int = 0, name: str = "running_total", block_size: int | None = None,
                  reverse: bool = False) -> DataFrame:
    """``seed`` plus the sum of ``value`` over this and all earlier rows of the key.

    With ``block_size`` the integer ``order`` column is cut into blocks of
    that width: block totals are summed per key (one row per key and block),
    and rows are summed only within their own block, so a hot key is spread
    over as many tasks as it has blocks. ``reverse`` gives suffix sums.
    """
    o = F.col(order).desc() if reverse else F.col(order).asc()
    if block_size is None:
        w = Window.partitionBy(*keys).orderBy(o).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(name, F.lit(seed) + F.sum(value).over(w))
    block = F.floor(F.col(order) / F.lit(block_size)).cast("bigint")
    blocked = df.withColumn("_block", block)
    block_totals = blocked.groupBy(*keys, "_block").agg(F.sum(value).alias("_bt"))
    ob = F.col("_block").desc() if reverse else F.col("_block").asc()
    wb = Window.partitionBy(*keys).orderBy(ob).rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_totals.select(*keys, "_block", F.coalesce(F.sum("_bt").over(wb), F.lit(0)).alias("_off"))
    wr = Window.partitionBy(*keys, "_block").orderBy(o).rowsBetween(Window.unboundedPreceding, 0)
    within = blocked.withColumn("_in", F.sum(value).over(wr))
    return within.join(offsets, [*keys, "_block"], "inner").withColumn(
        name, F.lit(seed) + F.col("_off") + F.col("_in")
    ).drop("_block", "_off", "_in")

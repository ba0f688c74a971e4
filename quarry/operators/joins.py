"""Joins: equi, enrichment, co-grouping, semi and range joins.

Broadcasting is used only behind a row count of the side being broadcast,
with a shuffle join as the fall-back, so a dimension that grows past the limit
degrades to a sort-merge join instead of failing executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import materialize

# Rows a broadcast side may have. A few million narrow rows fit comfortably in
# executor memory; beyond that the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    Meant for dimension tables read as they are (rules, catalogues): counting
    them is a cheap pass, and for a large one the count tells us not to
    broadcast, so the join falls back to a shuffle. Frames derived from the
    big tables are left to adaptive execution, which measures them anyway.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Equi-join; duplicate keys multiply."""
    return left.join(right, on, "inner")


def left_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return left.join(right, on, "left")


def right_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return left.join(right, on, "right")


def one_row_per_key(dim: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key by ``order``, so joins never multiply facts."""
    w = Window.partitionBy(*key).orderBy(*order)
    return dim.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def enrich_shuffle(fact: DataFrame, dim: DataFrame, on: Sequence[str],
                   order: Sequence[Column], keep_dim: bool = False) -> DataFrame:
    """Reduce-side enrichment: both sides shuffled on the key, dimension deduplicated.

    Facts without a match stay, or with ``keep_dim`` the dimension's rows
    without one instead.
    """
    join = right_join if keep_dim else left_join
    return join(fact, one_row_per_key(dim, on, order).hint("merge"), list(on))


def enrich_broadcast(fact: DataFrame, dim: DataFrame, on: Sequence[str],
                     order: Sequence[Column], defaults: dict | None = None,
                     max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Map-side enrichment: the deduplicated dimension is broadcast when small enough.

    A miss gives NULL, or the value in ``defaults`` for that column.
    """
    small = bounded_broadcast(one_row_per_key(dim, on, order), max_rows)
    out = fact.join(small, list(on), "left")
    for name, value in (defaults or {}).items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return out


def semi_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str],
              known_rows: int | None = None) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys``.

    ``known_rows`` states an upper bound the caller has by construction (such
    as a ``limit``); the key set is then broadcast without counting it.
    Otherwise adaptive execution picks the join from the key set's actual
    size once it is computed.
    """
    if known_rows is not None and known_rows <= BROADCAST_ROW_LIMIT:
        keys = F.broadcast(keys)
    return df.join(keys, on, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``keys``; all copies of ``df`` rows stay."""
    return df.join(keys, on, "left_anti")


def cogroup(frames: Sequence[DataFrame], key: str, values: Sequence[str],
            names: Sequence[str]) -> DataFrame:
    """For each key found in any frame, one sorted (possibly empty) list per frame.

    Each frame is pre-aggregated to one list per key before the outer joins,
    so the joins see one row per key and side. NULL values are left out of
    the lists, but a key whose rows all hold NULL still appears, with an
    empty list.
    """
    out = None
    for frame, value, name in zip(frames, values, names):
        grouped = frame.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.sort_array(F.collect_list(value)).alias(name)
        )
        out = grouped if out is None else out.join(grouped, key, "full_outer")
    for frame, value, name in zip(frames, values, names):
        dtype = frame.schema[value].dataType.simpleString()
        out = out.withColumn(name, F.coalesce(F.col(name), F.array().cast(f"array<{dtype}>")))
    return out


def _range_buckets(ranges: DataFrame, lo: str, hi: str, shift: int) -> DataFrame:
    return ranges.withColumn(
        "_bucket",
        F.explode(F.sequence(F.shiftright(F.col(lo), shift), F.shiftright(F.col(hi), shift))),
    )


def range_join(points: DataFrame, ranges: DataFrame, value: str, lo: str, hi: str,
               shift: int = 16, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Inner join on ``lo <= value <= hi``; every match is returned.

    Spark plans a bare range condition as a nested loop. Instead each range is
    cut into the buckets ``lo >> shift .. hi >> shift`` and joined on the
    point's single bucket, then the bounds are tested: a hash join, and no
    point is duplicated. For disjoint ranges over 32-bit values the bucket
    table has at most ``ranges + 2^(32 - shift)`` rows whatever the data size,
    and it is broadcast only when its row count is within ``max_rows``;
    otherwise both sides are shuffled on the bucket.
    """
    buckets = bounded_broadcast(_range_buckets(ranges, lo, hi, shift), max_rows)
    keyed = points.withColumn("_bucket", F.shiftright(F.col(value), shift))
    joined = keyed.join(buckets, "_bucket", "inner").where(
        (F.col(value) >= F.col(lo)) & (F.col(value) <= F.col(hi))
    )
    return joined.drop("_bucket")


def overlapping_ranges(ranges: DataFrame, lo: str, hi: str) -> DataFrame:
    """Pairs of neighbouring ranges (in ``lo`` order) that overlap; empty when disjoint.

    Sorting by ``lo`` and comparing each range with the previous one finds an
    overlap if there is any. The rule tables this is for are small.
    """
    w = Window.orderBy(F.col(lo), F.col(hi))
    return ranges.select(lo, hi, F.lag(hi).over(w).alias("_prev_hi")).where(
        F.col("_prev_hi") >= F.col(lo)
    )


def check_disjoint(ranges: DataFrame, lo: str, hi: str) -> DataFrame:
    """``ranges`` unchanged, after making sure no two of them overlap."""
    if overlapping_ranges(ranges, lo, hi).limit(1).count():
        raise ValueError("ranges overlap; a lookup needs disjoint ranges (use range_join for all matches)")
    return ranges


def range_lookup(points: DataFrame, ranges: DataFrame, value: str, lo: str, hi: str,
                 label: str, default: str = "unknown", shift: int = 16,
                 max_rows: int = BROADCAST_ROW_LIMIT, check: bool = True) -> DataFrame:
    """Exactly one label per point: the label of its range, else ``default``.

    Ranges must be disjoint (at most one match); with ``check`` overlapping
    ranges are refused. The bucketed equi-join is a left join, and the bound
    test sits in the join condition so a point whose bucket holds no matching
    range still keeps its row.
    """
    if check:
        check_disjoint(ranges, lo, hi)
    buckets = bounded_broadcast(
        _range_buckets(ranges.select(lo, hi, label), lo, hi, shift)
        .withColumnRenamed(lo, "_lo").withColumnRenamed(hi, "_hi").withColumnRenamed(label, "_label"),
        max_rows,
    )
    keyed = points.withColumn("_bucket", F.shiftright(F.col(value), shift))
    cond = (
        (keyed["_bucket"] == buckets["_bucket"])
        & (keyed[value] >= buckets["_lo"])
        & (keyed[value] <= buckets["_hi"])
    )
    joined = keyed.join(buckets, cond, "left")
    return joined.select(
        *[keyed[c] for c in points.columns],
        F.coalesce(buckets["_label"], F.lit(default)).alias(label),
    )


def join_filter_sum(left: DataFrame, right: DataFrame, condition: Column,
                    value: Column, name: str = "total") -> DataFrame:
    """A join written with no ``ON``: conditions only in the filter, then a sum.

    Catalyst moves the equality out of the filter into the join, so this plans
    as an equi-join rather than a cartesian product.
    """
    return left.join(right, how="inner").where(condition).agg(F.sum(value).alias(name))


#: Members of one group are paired in blocks of this many, so that the pairs of
#: a group with millions of members come from many tasks, each a bounded block.
PAIR_BLOCK = 2048


def blocks_of(df: DataFrame, key: str, block: int, name: str = "_nb") -> DataFrame:
    """How many blocks of about ``block`` rows each value of ``key`` fills."""
    return df.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias(name))


def pairs_within(df: DataFrame, group: str, member: str, names: tuple[str, str],
                 block: int = PAIR_BLOCK) -> DataFrame:
    """``names[0] < names[1]`` and ``group`` for every two members of a group.

    ``df`` has each member of a group once. The output grows with the square of
    a group's size. Members are hashed into blocks and every two blocks are
    joined apart, so no task sees more than ``block^2`` pairs of one group.
    """
    tagged = df.join(blocks_of(df, group, block), group).withColumn(
        "_blk", F.pmod(F.xxhash64(member), F.col("_nb")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    left = tagged.select(group, F.col(member).alias(names[0]), F.col("_blk").alias("_ba"), every.alias("_bb"))
    right = tagged.select(group, F.col(member).alias(names[1]), F.col("_blk").alias("_bb"), every.alias("_ba"))
    pairs = left.join(right, [group, "_ba", "_bb"]).where(F.col(names[0]) < F.col(names[1]))
    return pairs.select(*names, group)


def asof_join(left: DataFrame, right: DataFrame, on: Sequence[str], order: Sequence[str], block: Column,
              columns: Sequence[str], name: str = "match") -> DataFrame:
    """Each row of ``left`` with ``name``: the latest row of ``right`` with its key that comes before it.

    Both frames have the columns ``on`` and ``order``; ``name`` is a struct of
    the right row's ``columns``, null where no row comes before. Rows of both
    sides are sorted together once, never paired. ``block`` is a value, such as
    a day, that never falls along ``order``: rows are sorted within their block,
    and a block's first rows look up the latest earlier block, so a key with
    most of the rows is spread over its blocks.
    """
    keys, at = [*on, "_block"], F.struct(*order).alias("_at")
    rows = materialize(
        left.select(*on, block.alias("_block"), at, F.struct(*left.columns).alias("_row")).unionByName(
            right.dropna(subset=[*on]).select(*on, block.alias("_block"), at, F.struct(*columns).alias("_found")), allowMissingColumns=True))
    latest = rows.groupBy(*keys).agg(F.max_by("_found", F.when(F.col("_found").isNotNull(), F.col("_at"))).alias("_latest"))
    earlier = Window.partitionBy(*on).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    latest = latest.select(*keys, F.last("_latest", ignorenulls=True).over(earlier).alias("_earlier"))
    # Of rows at the same place, left ones come first: a match comes before its row.
    before = Window.partitionBy(*keys).orderBy("_at", F.col("_row").isNull()).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("_inside", F.last("_found", ignorenulls=True).over(before)).where(F.col("_row").isNotNull())
    return found.join(latest, keys, "left").select("_row.*", F.coalesce("_inside", "_earlier").alias(name))


def next_join(left: DataFrame, right: DataFrame, on: Sequence[str], time: str, wait: int, block: int,
              columns: Sequence[str], name: str = "next") -> DataFrame:
    """Each row of ``left`` with ``name``: the first row of ``right`` with its key that is at least ``wait`` later.

    ``time`` is a bigint column of both frames, and ``columns`` are the right
    row's that ``name`` holds, null where no row is that late. This is
    :func:`asof_join` with time running backwards, in blocks of ``block``.
    """
    # Unlike -t, no bigint makes ~t overflow. A left time too late to have a next row gets null. At the same place right rows come first.
    backwards = F.bitwise_not(F.col(time))
    found = asof_join(left.withColumns({"_back": F.try_subtract(backwards, F.lit(wait)), "_side": F.lit(1)}),
                      right.withColumns({"_back": backwards, "_side": F.lit(0)}),
                      on, ["_back", "_side"], F.floor(F.col("_back") / block), columns, name)
    return found.drop("_back", "_side")

"""Projection, filtering, layout and row numbering."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import checkpoint_dir


def from_rows(spark: SparkSession, rows: Iterable, schema: StructType | str | None = None,
              partitions: int | None = None) -> DataFrame:
    """A local collection as a distributed table (small inputs only)."""
    df = spark.createDataFrame(list(rows), schema)
    return df.repartition(partitions) if partitions else df


def project(df: DataFrame, *columns: Column | str, **exprs: Column) -> DataFrame:
    """Select, rename and compute columns."""
    out = df.select(*columns) if columns else df
    return out.withColumns(exprs) if exprs else out


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    return df.where(predicate)


def search_lines(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose text contains ``needle`` literally, case-sensitive."""
    return df.where(F.col(column).contains(F.lit(needle)))


def flatten_rows(df: DataFrame, column: str, position: str | None = None) -> DataFrame:
    """One row per element of an array column; NULL or empty arrays give none."""
    if position:
        return df.select("*", F.posexplode(column).alias(position, "_element")).drop(column) \
            .withColumnRenamed("_element", column).withColumn(position, F.col(position) + 1)
    return df.withColumn(column, F.explode(column))


def sample_rows(df: DataFrame, fraction: float, with_replacement: bool = False,
                seed: int = 42) -> DataFrame:
    """Bernoulli (or Poisson, with replacement) sample; a seed repeats the choice.

    The choice depends on the input partitioning, so a rerun over the same
    files with the same settings keeps the same rows.
    """
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Keep rows whose key hashes below ``fraction``: independent of partitioning."""
    bucket = F.abs(F.xxhash64(F.col(key), F.lit(seed))) % F.lit(1_000_000)
    return df.where(bucket < F.lit(int(round(fraction * 1_000_000))))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Name and type columns as ``schema`` says (casts follow ANSI rules)."""
    return df.to(schema)


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """SQL over the given frames, each registered as a temporary view."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)


def rebalance(df: DataFrame, n: int, keys: Iterable[str] = (), shuffle: bool = True) -> DataFrame:
    """Change the partitioning; rows are unchanged."""
    keys = list(keys)
    if not shuffle:
        return df.coalesce(n)
    return df.repartition(n, *keys) if keys else df.repartition(n)


def bucket_by_rule(column: Column, mapping: Mapping[str, int], default: int) -> Column:
    """Bucket number from a prefix rule, such as phone prefixes to regions."""
    expr = None
    for prefix, bucket in mapping.items():
        cond = column.startswith(prefix)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return (expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)).cast("int")


def by_output_partition(df: DataFrame, key: str) -> DataFrame:
    """Shuffle rows by ``key`` ahead of ``partitionBy(key)``, in right-sized tasks.

    The ``rebalance`` hint lets adaptive execution split a key value holding
    a large share of the rows into several tasks and merge small ones, so
    each output folder gets files near the advisory partition size, however
    large the data grows.
    """
    return df.hint("rebalance", key)


def materialize(df: DataFrame, mode: str = "checkpoint") -> DataFrame:
    """Compute once for several uses.

    ``checkpoint`` writes the rows to the session's checkpoint folder and cuts
    the lineage, so a lost executor does not recompute the whole plan;
    ``cache`` keeps them in executor memory and disk.
    """
    if mode == "cache":
        return df.persist()
    if mode == "checkpoint":
        checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    raise ValueError(f"unknown mode {mode!r}")


def row_index(df: DataFrame, order: list[Column | str], name: str = "row_index",
              total: str | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in a total order without a single-task window.

    The input (keep it to the columns needed) is materialized first, so the
    range sort's sampling pass reads that copy instead of recomputing the
    upstream plan. The rows are range-partitioned and sorted by ``order``
    (which should end in a unique key) and tagged with their partition and
    position, and that result is materialized too: range bounds come from a
    sample whose seed changes with every evaluation, so the partition-size
    table and the numbered rows must both read the same frozen copy. Each
    partition's offset comes from the size table, which has one row per
    partition and is broadcast safely. ``total`` optionally adds the row
    count to every row.
    """
    ordered = materialize(
        materialize(df)
        .orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    out = ordered.join(F.broadcast(sizes), "_pid").withColumn(
        name, F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    )
    if total:
        out = out.withColumnRenamed("_total", total)
    return out.drop("_pid", "_mid", "_offset", "_total")


def slice_rows(df: DataFrame, order: list[Column | str], n: int, keep: int | None = None,
               name: str = "slice") -> DataFrame:
    """Tag rows with one of ``n`` contiguous slices in ``order``.

    Of N rows, 0-based row p goes to slice ``((p+1)*n - 1) div N``: slices
    differ in size by at most one and later slices are not smaller.
    """
    indexed = row_index(df, order, "_p", total="_N")
    out = indexed.withColumn(
        name, F.expr(f"cast(((_p + 1) * {int(n)} - 1) div _N as int)")
    ).drop("_p", "_N")
    return out.where(F.col(name) == keep) if keep is not None else out

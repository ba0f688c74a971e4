"""Pieces the corpus operators share: checkpoints and distributed running sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

#: Text whose hashes or passages one task compares.
PART_BYTES = 16 << 20
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into the shared checkpoint folder, for several uses."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def text_parts(texts: DataFrame) -> int:
    """Into how many parts of about ``PART_BYTES`` the column ``text`` divides: one that a task holds in memory."""
    return int(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    return F.translate(text, UPPER, UPPER.lower())


def with_running_start(df: DataFrame, key: str, section: Column, order: list[Column | str],
                       value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``key`` that come earlier.

    ``section`` is a number that never falls along ``order``. Rows are summed
    within a section, and sections (one small row each) are summed per key, so
    a key that holds most of the table is still spread over its sections.
    ``df`` is read twice and should be materialized. A null key is a key.
    """
    cut = df.withColumn("_section", section).withColumn("_value", value)
    totals = cut.groupBy(key, "_section").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(key).orderBy("_section").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col(key).alias("_key"), F.col("_section").alias("_at"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"),
    )
    inside = (Window.partitionBy(key, "_section").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (
        cut.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(totals, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_section") == F.col("_at")))
        .withColumn(name, F.col("_base") + F.col("_inside"))
        .drop("_section", "_value", "_inside", "_key", "_at", "_base")
    )


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it reaches) for every end of ``edges`` (``a``, ``b``).

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest neighbour, until all nodes hang on their component's smallest.
    The rows stay as many as the edges at most, and rounds grow with the log of
    the longest chain. Edges of a node with itself keep it as its own component.
    """
    given = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    loops, edges, state = given.where("a = b").select("a"), given.where("a <> b"), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = checkpointed(edges.distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
        edges = checkpointed(edges.where("a <> b").distinct())
    found = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).unionByName(
        loops.select(F.col("a").alias("id"), F.col("a").alias("component")))
    return found.unionByName(roots).groupBy("id").agg(F.min("component").alias("component"))


def rows_with_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids`` (one column, nulls included), all columns as they were."""
    wanted = ids.toDF("_wanted").distinct()
    return docs.join(wanted, F.col(id_col).eqNullSafe(F.col("_wanted")), "left_semi")

"""Wide-column cells as a long table ``(row_key, family, qualifier, version, value)``.

A mutation log holds puts, cell deletes and row deletes in no order; what
survives is decided by versions alone:

* puts of one cell with the same version collapse to the greatest value;
* ``delete_row`` at v removes every put of the row with version <= v;
* ``delete_cell`` at v removes the single put of its cell with the greatest
  version <= v (chosen among all puts, deleted or not); later puts stay.

Finding "the greatest put version <= v" for every cell delete is an as-of
lookup. It is computed as a running maximum over the cell's mutations in
version order, cut into time blocks: block maxima are combined per cell and
rows are scanned only within their block, so a cell with a huge history is
processed by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.windows import top_n_per_group

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "version", "value"]

# Width of the version blocks (one hour of milliseconds).
VERSION_BLOCK = 3_600_000


def same_cell(a: DataFrame, b: DataFrame, *also: str) -> Column:
    """Whether rows of both agree in their cell, where NULL is a name like any other, and in the columns ``also``."""
    return reduce(Column.__and__, [*[a[c].eqNullSafe(b[c]) for c in CELL], *[a[c] == b[c] for c in also]])


def collapsed_puts(log: DataFrame, removed: DataFrame) -> DataFrame:
    """One put per cell and version, the greatest value (byte order), without those in ``removed``."""
    puts = log.where(F.col("op") == "put").select(*CELL_COLUMNS)
    marked = puts.unionByName(removed.withColumn("_removed", F.lit(True)), allowMissingColumns=True)
    return marked.groupBy(*CELL, "version").agg(F.max("value").alias("value"), F.max("_removed").alias("_removed")).where(
        F.col("_removed").isNull()).drop("_removed")


def cell_delete_targets(puts: DataFrame, log: DataFrame, block: int = VERSION_BLOCK) -> DataFrame:
    """``(cell, version)`` of the puts removed by cell deletes; only cells that have deletes are looked up."""
    deletes = log.where(F.col("op") == "delete_cell").select(*CELL, "version").distinct()
    puts = puts.join(deletes, same_cell(puts, deletes), "left_semi")
    events = puts.select(*CELL, "version", F.lit(0).alias("_kind")).unionByName(deletes.withColumn("_kind", F.lit(1)))
    events = events.withColumn("_blk", F.floor(F.col("version") / F.lit(block)).cast("bigint"))
    # Block maxima and the scan within blocks both read this one shuffle.
    events = events.where(F.col("_blk").isNotNull()).repartition(*CELL, "_blk")
    put = F.when(F.col("_kind") == 0, F.col("version"))
    block_max = events.groupBy(*CELL, "_blk").agg(F.max(put).alias("_bmax"))
    before = Window.partitionBy(*CELL).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(*CELL, "_blk", F.max("_bmax").over(before).alias("_carry"))
    within = Window.partitionBy(*CELL, "_blk").orderBy("version", "_kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    scanned = events.withColumn("_run", F.max(put).over(within)).where(F.col("_kind") == 1)
    targets = scanned.join(carried, same_cell(scanned, carried, "_blk"), "inner").select(
        *[scanned[c] for c in CELL], F.greatest(F.col("_run"), F.col("_carry")).alias("version")
    )
    return targets.where(F.col("version").isNotNull()).distinct()


def row_delete_targets(puts: DataFrame, log: DataFrame) -> DataFrame:
    """``(cell, version)`` of the puts removed by row deletes."""
    row_deletes = log.where(F.col("op") == "delete_row").groupBy("row_key").agg(F.max("version").alias("_row_deleted"))
    later = F.coalesce(F.col("version") > F.col("_row_deleted"), F.lit(False))
    return puts.join(row_deletes.where(F.col("_row_deleted").isNotNull()), "row_key").where(~later).select(*CELL, "version")


def surviving_puts(log: DataFrame, block: int = VERSION_BLOCK) -> DataFrame:
    """Puts still visible after every delete in the log.

    Deletes look up cells and versions only; values are shuffled once, when the
    puts collapse. ``block`` is the version width of the blocks the as-of lookup
    works in.
    """
    puts = log.where(F.col("op") == "put").select(*CELL, "version")
    removed = cell_delete_targets(puts, log, block).unionByName(row_delete_targets(puts, log))
    return collapsed_puts(log, removed).select(*CELL_COLUMNS)


def latest_cells(cells: DataFrame) -> DataFrame:
    """The newest version and value of every cell (partial aggregation, no window)."""
    newest = cells.groupBy(*CELL).agg(F.max(F.struct("version", "value")).alias("_n"))
    return newest.select(*CELL, F.col("_n.version").alias("version"), F.col("_n.value").alias("value"))


def keep_versions(cells: DataFrame, max_versions: Mapping[str, int], default: int = 1) -> DataFrame:
    """Each cell's newest versions, as many as its family allows."""
    most = max([default, *max_versions.values()])
    allowed = F.lit(default)
    for family, n in max_versions.items():
        allowed = F.when(F.col("family") == family, F.lit(n)).otherwise(allowed)
    ranked = top_n_per_group(cells, CELL, [F.col("version").desc()], most, rank="_rank")
    return ranked.where(F.col("_rank") <= allowed).select(*CELL_COLUMNS)


def get_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Latest cells of the given row keys."""
    return latest_cells(cells.where(F.col("row_key").isin(list(keys))))


def scan_cells(cells: DataFrame, start: str, stop: str, family: str | None = None) -> DataFrame:
    """Latest cells with ``start <= row_key < stop`` compared as bytes."""
    sel = cells.where((F.col("row_key") >= start) & (F.col("row_key") < stop))
    if family is not None:
        sel = sel.where(F.col("family") == family)
    return latest_cells(sel)


def cells_to_rows(latest: DataFrame, qualifiers: Sequence[str], default: str = "",
                  columns: Mapping[str, str] | None = None) -> DataFrame:
    """One wide row per row key; a missing cell reads as ``default``."""
    columns = columns or {}
    aggs = [
        F.coalesce(F.max(F.when(F.col("qualifier") == q, F.col("value"))), F.lit(default)).alias(columns.get(q, q))
        for q in qualifiers
    ]
    return latest.groupBy("row_key").agg(*aggs)


def rows_to_cells(df: DataFrame, row_key: str, family: str, columns: Sequence[str],
                  version: str) -> DataFrame:
    """Wide rows to one cell per non-NULL column value; identical cells collapse."""
    stacked = df.select(
        F.col(row_key).alias("row_key"),
        F.col(version).alias("version"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value")) for c in columns
        ])).alias("_c"),
    )
    return stacked.where(F.col("_c.value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), F.col("_c.qualifier").alias("qualifier"), "version",
        F.col("_c.value").alias("value"),
    ).distinct()

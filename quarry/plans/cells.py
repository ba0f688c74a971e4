"""Cell-store jobs over the mutation log: current cells, versions, changes, gets, scans, pivots."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cells as cellops
from quarry.session import new_output_dir, prepare
from quarry.sources.catalog import save_table
from quarry.sources.tables import read_table

# Versions each column family keeps.
FAMILY_VERSIONS = {"info": 2, "stats": 1}
DEVICE_QUALIFIERS = ["name", "age", "city", "os"]


def mutation_log(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "cell_log")


def current_cells(spark: SparkSession, folder: str) -> DataFrame:
    return cellops.surviving_puts(mutation_log(spark, folder))


def latest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Current version and value of every cell after all puts and deletes."""
    return cellops.latest_cells(current_cells(spark, folder))


def upsert_mutations(spark: SparkSession, store: str, mutations: DataFrame) -> DataFrame:
    """Append mutations to the store's log; rerunning a batch adds nothing new.

    The store keeps the whole log (puts and delete markers), because a later
    cell delete may uncover an older put that a version limit had hidden.
    """
    log_path = f"{store}/log"
    try:
        existing = spark.read.parquet(log_path)
        fresh = mutations.subtract(existing.select(*mutations.columns))
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        fresh = mutations
    fresh.distinct().write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path)


def run_cell_versions(spark: SparkSession, source: str, store: str) -> DataFrame:
    log = upsert_mutations(spark, store, mutation_log(spark, source))
    kept = cellops.keep_versions(cellops.surviving_puts(log), FAMILY_VERSIONS)
    kept.orderBy("row_key", "family", "qualifier", F.col("version").desc()).write.mode("overwrite") \
        .parquet(f"{store}/cells")
    return spark.read.parquet(f"{store}/cells")


def cell_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's newest surviving versions: two in ``info``, one in ``stats``."""
    return run_cell_versions(spark, folder, new_output_dir(spark, "cell_versions"))


def changes_since(log: DataFrame, version: int) -> DataFrame:
    """Cells added, removed or changed by the mutations from ``version`` on, with old and new value.

    Both states are grouped by cell instead of joined, as NULL is a name like
    any other there. A value is wrapped, which tells NULL from no cell.
    """
    def state(mutations: DataFrame, name: str) -> DataFrame:
        return cellops.latest_cells(cellops.surviving_puts(mutations)).select(*cellops.CELL, F.struct("value").alias(name))

    both = state(log.where(F.col("version") < version), "old").unionByName(state(log, "new"), allowMissingColumns=True)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.groupBy(*cellops.CELL).agg(F.max("old").alias("old"), F.max("new").alias("new")).where("NOT old <=> new").select(
        *cellops.CELL, change.alias("change"), F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"))


def cell_changes(spark: SparkSession, folder: str, since: datetime = datetime(2026, 3, 16, tzinfo=timezone.utc)) -> DataFrame:
    """Change report of the store since the given moment."""
    return changes_since(mutation_log(spark, folder), int(since.timestamp() * 1000))


def get_cells(spark: SparkSession, folder: str, keys: tuple[str, ...] = ("42", "12", "1203")) -> DataFrame:
    return cellops.get_cells(current_cells(spark, folder), list(keys))


def scan_cells(spark: SparkSession, folder: str, start: str = "10", stop: str = "11") -> DataFrame:
    return cellops.scan_cells(current_cells(spark, folder), start, stop, family="info")


def cells_to_rows(spark: SparkSession, folder: str, table: str = "device_rows") -> DataFrame:
    """Current ``info`` cells pivoted to one row per key, written to a catalog table."""
    info = cellops.latest_cells(current_cells(spark, folder).where(F.col("family") == "info"))
    rows = cellops.cells_to_rows(info, DEVICE_QUALIFIERS)
    return save_table(spark, rows, table, new_output_dir(spark, "cells_to_rows"))


def rows_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows as ``info`` cells versioned by update time."""
    products = read_table(spark, folder, "products").withColumn("_version", F.unix_millis("updated_at"))
    return cellops.rows_to_cells(products, "product_id", "info", ["name", "category", "list_price"], "_version")

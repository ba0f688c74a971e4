"""Catalog tables: create, load, append without repeats, export.

Tables are external (their files live at a path the caller gives), so a job
controls where its data goes and reruns never depend on a warehouse folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import write_text


def save_table(spark: SparkSession, df: DataFrame, name: str, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as the catalog table ``name`` stored at ``path`` and return the table."""
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def new_database(spark: SparkSession, location: str) -> str:
    """Create a database for one run under ``location`` and return its name, so that no table of another run changes."""
    name = f"run_{uuid.uuid4().hex}"
    create_database(spark, name, f"{location}/{name}.db")
    return name


def create_table(spark: SparkSession, name: str, schema: str, path: str,
                 partition_by: Sequence[str] = ()) -> None:
    """Create an external Parquet table if it does not exist yet."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet{parts} LOCATION '{path}'")


def create_and_load_table(spark: SparkSession, database: str, table: str, schema: str,
                          rows: DataFrame, location: str) -> DataFrame:
    """Use a database, create the table if absent and let it hold ``rows`` only.

    Every load goes to a folder of its own, to which the table then points;
    the files of earlier loads stay where they are.
    """
    create_database(spark, database, f"{location}/{database}.db")
    name = f"`{database}`.`{table}`"
    path = f"{location}/{database}.db/{table}/{uuid.uuid4().hex}"
    create_table(spark, name, schema, path)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    rows.select(*spark.table(name).columns).write.insertInto(name)
    return spark.table(name)


def list_tables(spark: SparkSession, database: str) -> list[str]:
    return [t.name for t in spark.catalog.listTables(database)]


def list_databases(spark: SparkSession) -> list[str]:
    return [d.name for d in spark.catalog.listDatabases()]


def ingest_to_table(spark: SparkSession, rows: DataFrame, name: str, key: Sequence[str]) -> None:
    """Append the rows whose key is not in the table yet.

    The new rows are found with an anti join on the key, so ingesting the same
    files twice adds nothing. Only the key columns of the table are read; the
    appended files become visible only when the write commits. A null in the
    key equals another null.
    """
    existing = spark.table(name).select(*[F.col(c).alias(f"_known_{c}") for c in key])
    known = F.lit(True)
    for c in key:
        known &= F.col(c).eqNullSafe(F.col(f"_known_{c}"))
    fresh = rows.join(existing, known, "left_anti").dropDuplicates(list(key))
    fresh.select(*spark.table(name).columns).write.insertInto(name)


def export_table(spark: SparkSession, name: str, columns: Sequence[str], path: str,
                 limit: int | None = None, sep: str = "\t") -> DataFrame:
    """Project a catalog table and write one delimited text line per row."""
    df = spark.table(name).select(*columns)
    if limit is not None:
        df = df.limit(limit)
    write_text(df, path, list(columns), sep=sep)
    return spark.read.text(path)


def quarantine(df: DataFrame, path: str) -> None:
    """Append the rows that ``path`` does not hold yet, so a repeated load adds no second copies."""
    df.limit(0).write.mode("ignore").parquet(path)
    df.exceptAll(df.sparkSession.read.schema(df.schema).parquet(path)).write.mode("append").parquet(path)

"""File sources and sinks: text, CSV, JSON, Parquet, sequence and object files.

Writers take the output folder as an argument and write with Spark's
committers, so a failed task's partial files never become visible.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.relational import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024


def delimited_line(columns: Sequence[Column | str], sep: str = "\t", null: str = "") -> Column:
    """One text line from columns; NULLs become ``null`` text so no field shifts."""
    cols = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null)) for c in columns]
    return F.concat_ws(sep, *cols)


def write_text(df: DataFrame, path: str, columns: Sequence[Column | str] | None = None,
               sep: str = "\t", mode: str = "errorifexists", compression: str | None = None,
               partition_by: Sequence[str] = ()) -> None:
    """Write one delimited line per row."""
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in partition_by]
    out = df.select(delimited_line(cols, sep).alias("value"), *partition_by)
    writer = out.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def read_text(spark: SparkSession, path: str, with_file_name: bool = False,
              recursive: bool = True, glob: str | None = None) -> DataFrame:
    """Lines of a file, folder or glob, optionally with the file each came from."""
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.text(path)
    if with_file_name:
        df = df.select("value", F.col("_metadata.file_path").alias("file_path"))
    return df


def read_text_lines_numbered(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every line of every text file under ``folder`` with its relative path and line number.

    Lines end with ``\n``. A final newline ends the last line rather than
    starting an empty one; an empty file has no lines. A byte order mark that
    starts a file is not part of its first line.

    Large files are read in splits. The lines of a split get consecutive ids
    in one task, so a line's number is its place in the split after the lines
    of the file's earlier splits, whose counts take one small row each.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = materialize(reader.text(folder).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_id"),
    ))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("_path", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")).select(
        "_path", "_split", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    root = folder.rstrip("/").split("://")[-1]
    return lines.join(splits, ["_path", "_split"]).select(
        F.regexp_replace("_path", r"^.*?" + _quote(root) + "/", "").alias("file_name"),
        (F.col("_id") + F.col("_shift")).cast("int").alias("line_no"),
        "line",
    )


def _quote(text: str) -> str:
    return "\\Q" + text + "\\E"


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True,
              null_value: str | None = None, mode: str = "errorifexists") -> None:
    """CSV with quoting such that NULL and empty text stay distinct on read-back."""
    writer = df.write.mode(mode).option("sep", sep).option("header", str(header).lower())
    writer = writer.option("emptyValue", '""').option("quoteAll", "false")
    writer = writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, sep: str = ",",
             header: bool = True, infer: bool = False, null_value: str | None = None) -> DataFrame:
    """CSV read with an explicit schema, or inference when asked for."""
    reader = spark.read.option("sep", sep).option("header", str(header).lower())
    reader = reader.option("emptyValue", "").option("multiLine", "true")
    reader = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    return reader.csv(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> bool:
    """Generic save; returns False when ``errorifexists`` found the path taken."""
    try:
        df.write.mode(mode).format(fmt).save(path)
        return True
    except Exception as err:
        if mode in ("error", "errorifexists") and "already exists" in str(err).lower():
            return False
        raise


def query_file(spark: SparkSession, fmt: str, path: str, select: str) -> DataFrame:
    """SQL straight over a file path: ``select`` is the query up to ``FROM``, exclusive.

    The rest of the statement (``WHERE``/``GROUP BY``) can follow a ``{table}``
    placeholder in ``select``.
    """
    table = f"{fmt}.`{path}`"
    return spark.sql(select.format(table=table))


def write_sequence_file(df: DataFrame, path: str, key: str, value: str) -> None:
    """Text key/value pairs as a Hadoop SequenceFile (``Text``, ``Text``)."""
    pairs = df.select(F.col(key).cast("string"), F.col(value).cast("string")).rdd.map(tuple)
    pairs.saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, f"{key} string, {value} string")


def write_object_file(df: DataFrame, path: str) -> None:
    """Rows as pickled record batches (Python's object-file form; trusted files only)."""
    df.rdd.map(tuple).saveAsPickleFile(path)


def read_object_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.pickleFile(path), schema)


def compact_files(spark: SparkSession, df: DataFrame, source_bytes: int, path: str,
                  fmt: str = "parquet", target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite ``df`` as about ``source_bytes / target_bytes`` files, at least one.

    Rows are unchanged; partitions are cut by round-robin repartitioning so
    files come out of similar size and none is empty.
    """
    n = max(1, math.ceil(source_bytes / target_bytes))
    df.repartition(n).write.mode("errorifexists").format(fmt).save(path)
    return n


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Recursive listing of a folder as ``(path, size, modified)``; contents are not read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.col("path"), F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
    )


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (a listing; file contents are not read)."""
    total = file_inventory(spark, path).agg(F.sum("size")).first()[0]
    return int(total or 0)


def write_routed(df: DataFrame, route: Column, path: str, text: str = "line") -> None:
    """Each row to the text output of its route, one folder per route."""
    df.select(F.col(text).alias("value"), route.alias("route")).write.mode("errorifexists") \
        .partitionBy("route").text(path)

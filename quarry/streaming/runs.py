"""Streaming jobs run over the topic-record table of a data folder.

The folder's ``topic_records`` files are the stream's source, read from the
start; each run writes to a fresh folder under the session's work folder and
returns its sink's final contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.access import rules as ip_rules
from quarry.session import new_output_dir, prepare
from quarry.streaming import jobs
from quarry.sources.catalog import new_database
from quarry.sources.files import file_inventory
from quarry.sources.tables import table_path
from quarry.streaming.sources import topic_stream


def records(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The folder's topic records as a stream.

    A file source streams a directory: a table stored as one file is picked
    out of the folder by name, a table stored as a directory of part files is
    streamed from that directory.
    """
    prepare(spark)
    table = table_path(folder, "topic_records")
    files = file_inventory(spark, table).select("path").limit(2).collect()
    if len(files) == 1 and files[0].path.rstrip("/").endswith("/topic_records.parquet"):
        return topic_stream(spark, folder, glob="topic_records.parquet", max_files_per_trigger=max_files_per_trigger)
    return topic_stream(spark, table, max_files_per_trigger=max_files_per_trigger,
                        options={"recursiveFileLookup": "true"})


def read_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record, key and value as text."""
    return jobs.ingest_records(records(spark, folder), new_output_dir(spark, "read_topic_records"))


def stream_devices_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Valid device records appended to table ``device_records`` of a new database."""
    out = new_output_dir(spark, "stream_devices_to_table")
    table = f"{new_database(spark, out)}.device_records"
    spark.sql(
        f"CREATE TABLE {table} (part_no int, log_offset bigint, action string, name string, "
        f"version string, os string, core string, mail string) USING parquet LOCATION '{out}/table'"
    )
    return jobs.devices_to_table(records(spark, folder), table, out)


def stream_devices_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.devices_to_cells(records(spark, folder), new_output_dir(spark, "stream_devices_to_cells"))


def stream_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.vertices_to_files(records(spark, folder), new_output_dir(spark, "stream_vertices"))


def stream_relay(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.relay(records(spark, folder), "orders", new_output_dir(spark, "stream_relay"))


def stream_transform(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.transform_words(records(spark, folder), new_output_dir(spark, "stream_transform"))


def stream_running_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.running_word_counts(records(spark, folder), new_output_dir(spark, "stream_running_word_counts"))


def stream_batch_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.batch_word_counts(records(spark, folder), new_output_dir(spark, "stream_batch_word_counts"))


def stream_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.window_word_counts(records(spark, folder), new_output_dir(spark, "stream_window_counts"))


def stream_window_sum(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.window_income(records(spark, folder), new_output_dir(spark, "stream_window_sum"))


def stream_total_income(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.total_income(records(spark, folder), new_output_dir(spark, "stream_total_income"))


def stream_income_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.income_by(records(spark, folder), new_output_dir(spark, "stream_income_by_category"), "category")


def stream_income_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.income_by_region(records(spark, folder), ip_rules(spark, folder),
                                 new_output_dir(spark, "stream_income_by_region"))


def device_state(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.device_state(records(spark, folder), new_output_dir(spark, "device_state"))

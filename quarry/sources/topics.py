"""Topic records (message-log entries) as a source and a sink.

On a cluster the transport is Kafka (``format="kafka"`` with the usual
``kafka.bootstrap.servers`` option); the same calls accept any file format,
which keeps topic-shaped data in a folder of files with ``key`` and
``value`` columns, as used on a single machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = "topic string, part_no int, log_offset bigint, msg_key string, msg_value string, ts timestamp"


def publish_rows(df: DataFrame, value: Column, key: Column | None, target: str,
                 fmt: str = "parquet", topic: str | None = None, options: dict | None = None) -> None:
    """Write one record per row: ``key`` (may be absent) and ``value`` as text."""
    records = df.select(
        (key.cast("string") if key is not None else F.lit(None).cast("string")).alias("key"),
        value.cast("string").alias("value"),
    )
    writer = records.write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").option("topic", topic or target).save()
    else:
        writer.mode("append").format(fmt).save(target)


def read_records(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Records written by :func:`publish_rows` to a file target."""
    return spark.read.format(fmt).load(source)


def decode_kafka(df: DataFrame) -> DataFrame:
    """Kafka source rows to topic records with text key and value."""
    return df.select(
        "topic",
        F.col("partition").alias("part_no"),
        F.col("offset").alias("log_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("ts"),
    )

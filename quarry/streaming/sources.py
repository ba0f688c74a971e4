"""Streaming sources and sinks.

Topic records come from Kafka on a cluster (``fmt="kafka"``) or from a folder
of record files on one machine; either way the result has the topic-record
columns. Sinks are exactly-once: the file sink's commit log, or a
``foreachBatch`` writer that overwrites a per-batch folder, so a replayed
batch replaces its own output instead of adding a copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.topics import TOPIC_SCHEMA, decode_kafka


def topic_stream(spark: SparkSession, source: str, fmt: str = "parquet", glob: str | None = None,
                 max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Topic records as a stream, from the earliest offsets.

    ``source`` is the topic pattern for Kafka (with ``kafka.bootstrap.servers``
    in ``options``) or a folder of record files for a file format.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribePattern", source) \
            .option("startingOffsets", "earliest").options(**(options or {}))
        return decode_kafka(reader.load())
    return file_stream(spark, source, TOPIC_SCHEMA, fmt, max_files_per_trigger, glob, options)


def file_stream(spark: SparkSession, folder: str, schema: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, glob: str | None = None,
                options: dict | None = None) -> DataFrame:
    """New files of a folder as a stream, with an explicit schema."""
    reader = spark.readStream.schema(schema).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket (``value`` column); for demonstrations only,
    as the socket source keeps no offsets and cannot replay after a failure."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def deduplicate(stream: DataFrame, keys: Sequence[str], horizon: str | None = None,
                event_time: str = "ts") -> DataFrame:
    """Drop redelivered copies by identity.

    Without ``horizon`` every identity seen is kept in state, so a copy is
    dropped however late it comes. With ``horizon`` (e.g. ``"1 day"``) state
    is kept only that long behind the newest event time, which bounds state
    for unbounded streams but drops records arriving later than that.
    """
    if horizon is None:
        return stream.dropDuplicates(list(keys))
    return stream.withWatermark(event_time, horizon).dropDuplicatesWithinWatermark(list(keys))


def run_available(writer, name: str | None = None) -> StreamingQuery:
    """Process everything available now, in as many batches as the source limits allow."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream {name or q.name} failed: {q.exception()}")
    return q


def to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
             partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append the stream to files with the exactly-once file sink and wait for the backlog."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_available(writer.option("path", path))


def to_table(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append the stream to a catalog table and wait for the backlog."""
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    q = writer.trigger(availableNow=True).toTable(table)
    q.awaitTermination()
    return q


def upsert_batches(path: str):
    """A ``foreachBatch`` writer keeping every batch's changed rows under ``batch=<id>``.

    A replayed batch overwrites its own folder, so the log is exactly-once;
    :func:`read_latest` turns it into the current table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def to_upsert_log(stream: DataFrame, path: str, checkpoint: str, mode: str = "update") -> StreamingQuery:
    """Run an aggregating stream, logging the rows each batch changed."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(upsert_batches(path))
    return run_available(writer)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current value of every key in an upsert log: its row from the latest batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*keys, "batch")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

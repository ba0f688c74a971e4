"""Structured Streaming jobs over the message log.

Each ``*_stream`` function builds the streaming plan from a stream of topic
records; each job function runs it over everything available (a finite
backlog, as a scheduled job would), into a sink under ``out``, and returns
the sink's final contents. Running totals are keyed state in the checkpoint,
so a restarted job continues from its last committed batch and rewrites
absolute values, never increments.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.functions.text import tokens
from quarry.operators.joins import next_join, range_lookup
from quarry.plans.parse import TOPIC_KEY, parse_device_values, parse_order_values, parse_vertex_values
from quarry.streaming.sources import (
    deduplicate,
    read_latest,
    run_available,
    to_files,
    to_table,
    to_upsert_log,
)

DEVICE_COLUMNS = ["part_no", "log_offset", "action", "name", "version", "os", "core", "mail"]


def of_topic(records: DataFrame, topic: str, horizon: str | None = None) -> DataFrame:
    """Distinct records of one topic."""
    return deduplicate(records.where(F.col("topic") == topic), TOPIC_KEY, horizon)


# --- ingest ----------------------------------------------------------------------------


def ingest_records(records: DataFrame, out: str, horizon: str | None = None) -> DataFrame:
    """Every distinct record appended to ``out/records`` (exactly once across restarts)."""
    distinct = deduplicate(records, TOPIC_KEY, horizon)
    to_files(distinct, f"{out}/records", f"{out}/_checkpoints/records")
    return records.sparkSession.read.parquet(f"{out}/records")


ACTION_LINE_SCHEMA = "line_id bigint, file_name string, line string"
ACTION_STREAM_COLUMNS = ["line_id", "user_id", "session_id", "page_id", "action_time", "city_id"]


def ingest_action_files(spark: SparkSession, folder: str, out: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Clickstream files arriving in ``folder`` parsed and appended; bad lines quarantined.

    The file source reads new files with an explicit schema, a bounded number
    per micro-batch; its checkpoint makes a restarted job skip files already
    committed.
    """
    from quarry.plans.parse import parse_action_lines
    from quarry.streaming.sources import file_stream

    lines = file_stream(spark, folder, ACTION_LINE_SCHEMA, "parquet", max_files_per_trigger,
                        options={"recursiveFileLookup": "true"})
    parsed = parse_action_lines(lines)
    to_files(parsed.valid.select(*ACTION_STREAM_COLUMNS), f"{out}/actions", f"{out}/_checkpoints/actions")
    to_files(parsed.invalid, f"{out}/quarantine", f"{out}/_checkpoints/quarantine")
    return spark.read.parquet(f"{out}/actions")


PAYMENT_SECONDS = 24 * 3600


def unpaid_orders(spark: SparkSession, folder: str, out: str, max_files_per_trigger: int = 8,
                  within: int = PAYMENT_SECONDS) -> DataFrame:
    """Ordered products without a payment by the same user up to ``within`` seconds later.

    The stream keeps one row per product ordered or paid in ``out/items``,
    exactly once across restarts. The list is made from all of them, because a
    payment may arrive before its order or long after it. Each order looks up the first
    payment from its own time on, in one sorted pass.
    """
    from quarry.plans.clickstream import action_kind
    from quarry.plans.parse import parse_action_lines
    from quarry.streaming.sources import file_stream

    lines = file_stream(spark, folder, ACTION_LINE_SCHEMA, "parquet", max_files_per_trigger,
                        options={"recursiveFileLookup": "true"})
    acts = parse_action_lines(lines).valid
    kind = action_kind(acts)
    ids = F.when(kind == "order", F.col("order_product_ids")).when(kind == "pay", F.col("pay_product_ids"))
    to_files(acts.select("line_id", "user_id", F.unix_seconds("action_time").alias("at"), kind.alias("kind"),
                         F.explode(F.array_distinct(ids)).alias("product_id")), f"{out}/items", f"{out}/_checkpoints/items")
    items = spark.read.parquet(f"{out}/items")
    orders, payments = (items.where(F.col("kind") == k).drop("kind") for k in ("order", "pay"))
    found = next_join(orders, payments, ["user_id", "product_id"], "at", 0, within, ["at"], "paid")
    return found.where(F.coalesce(F.col("paid.at") - F.col("at") > within, F.lit(True))).select(
        "line_id", "product_id", "user_id", F.timestamp_seconds("at").alias("ordered_at"))


def devices_to_table(records: DataFrame, table: str, out: str) -> DataFrame:
    """Valid device records appended to a catalog table; invalid ones quarantined."""
    parsed = parse_device_values(of_topic(records, "devices"))
    to_table(parsed.valid.select(*DEVICE_COLUMNS), table, f"{out}/_checkpoints/devices")
    to_files(parsed.invalid, f"{out}/quarantine", f"{out}/_checkpoints/quarantine")
    return records.sparkSession.table(table)


DEVICE_CELL_QUALIFIERS = ["action", "name", "version", "os", "core", "mail"]


def device_cells_stream(records: DataFrame) -> DataFrame:
    """Each valid device record as one ``info`` cell per non-NULL field."""
    devices = parse_device_values(of_topic(records, "devices")).valid
    cells = devices.select(
        F.concat_ws("-", F.col("part_no").cast("string"), F.col("log_offset").cast("string")).alias("row_key"),
        F.unix_millis("ts").alias("version"),
        F.explode(F.array(*[F.struct(F.lit(q).alias("qualifier"), F.col(q).alias("value"))
                            for q in DEVICE_CELL_QUALIFIERS])).alias("_c"),
    )
    return cells.where(F.col("_c.value").isNotNull()).select(
        "row_key", F.lit("info").alias("family"), F.col("_c.qualifier").alias("qualifier"), "version",
        F.col("_c.value").alias("value"),
    )


def devices_to_cells(records: DataFrame, out: str) -> DataFrame:
    to_files(device_cells_stream(records), f"{out}/cells", f"{out}/_checkpoints/cells")
    return records.sparkSession.read.parquet(f"{out}/cells")


def vertices_to_files(records: DataFrame, out: str) -> DataFrame:
    """Valid ``label,int,string`` records to a vertex file sink; others quarantined."""
    parsed = parse_vertex_values(of_topic(records, "vertices"))
    to_files(parsed.valid.select("part_no", "log_offset", "label", "property1", "property2"),
             f"{out}/vertices", f"{out}/_checkpoints/vertices")
    to_files(parsed.invalid, f"{out}/quarantine", f"{out}/_checkpoints/quarantine")
    return records.sparkSession.read.parquet(f"{out}/vertices")


def relay(records: DataFrame, topic: str, out: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Values of one topic copied to a target topic without keys."""
    values = of_topic(records, topic).select(F.lit(None).cast("string").alias("key"), F.col("msg_value").alias("value"))
    writer = values.writeStream.option("checkpointLocation", f"{out}/_checkpoints/relay").options(**(options or {}))
    if fmt == "kafka":
        run_available(writer.format("kafka"))
        return values
    run_available(writer.format(fmt).outputMode("append").option("path", f"{out}/target"))
    return records.sparkSession.read.parquet(f"{out}/target").select(F.col("value").alias("msg_value"))


def transform_words(records: DataFrame, out: str, fn: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """A stateless per-record rewrite of the word stream (default: value repeated twice)."""
    words = of_topic(records, "words")
    rewrite = fn or (lambda df: df.select("part_no", "log_offset",
                                          F.concat("msg_value", "msg_value").alias("value_twice")))
    to_files(words.transform(rewrite), f"{out}/words", f"{out}/_checkpoints/words")
    return records.sparkSession.read.parquet(f"{out}/words")


# --- running totals --------------------------------------------------------------------


def _latest(records: DataFrame, stream: DataFrame, out: str, keys: list[str]) -> DataFrame:
    to_upsert_log(stream, f"{out}/totals", f"{out}/_checkpoints/totals")
    spark = records.sparkSession
    try:
        return read_latest(spark, f"{out}/totals", keys)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], stream.schema)


def word_occurrences_stream(records: DataFrame) -> DataFrame:
    words = of_topic(records, "words").select(F.explode(tokens("msg_value")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def running_word_counts(records: DataFrame, out: str) -> DataFrame:
    return _latest(records, word_occurrences_stream(records), out, ["word"])


def batch_word_counts(records: DataFrame, out: str) -> DataFrame:
    """Word counts of each micro-batch on its own (reset every batch)."""
    words = of_topic(records, "words").select(F.explode(tokens("msg_value")).alias("word"))

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")) \
            .write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")

    run_available(words.writeStream.option("checkpointLocation", f"{out}/_checkpoints/counts")
                  .foreachBatch(count_batch))
    return records.sparkSession.read.parquet(f"{out}/counts")


def order_values(records: DataFrame) -> DataFrame:
    return parse_order_values(of_topic(records, "orders")).valid


def total_income(records: DataFrame, out: str) -> DataFrame:
    """One row: number of distinct valid orders and the sum of their prices."""
    totals = order_values(records).groupBy().agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").cast("decimal(38,2)").alias("income")
    )
    to_upsert_log(totals, f"{out}/totals", f"{out}/_checkpoints/totals", mode="complete")
    log = records.sparkSession.read.parquet(f"{out}/totals")
    return log.where(F.col("batch") == log.agg(F.max("batch")).first()[0]).select("orders", "income")


def income_by(records: DataFrame, out: str, key: str) -> DataFrame:
    totals = order_values(records).groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").cast("decimal(38,2)").alias("income")
    )
    return _latest(records, totals, out, [key])


def income_by_region(records: DataFrame, rules: DataFrame, out: str, default: str = "unknown") -> DataFrame:
    """Revenue per province of the buyer's IP; the rules are a static table joined to the stream."""
    from quarry.functions.network import ipv4_number

    orders = order_values(records).withColumn("ip_number", ipv4_number(F.col("ip")))
    labelled = range_lookup(orders, rules, "ip_number", "lo", "hi", "province", default)
    totals = labelled.groupBy("province").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").cast("decimal(38,2)").alias("income")
    )
    return _latest(records, totals, out, ["province"])


# --- windows ---------------------------------------------------------------------------


def window_word_counts(records: DataFrame, out: str, length: str = "9 hours", slide: str = "6 hours",
                       lateness: str = "3650 days") -> DataFrame:
    """Sliding-window word counts by record time; windows start at multiples of ``slide``.

    A backlog is read in any order, so by default no record is too late. An
    endless stream can bound its state by a shorter ``lateness``.
    """
    words = of_topic(records, "words").withWatermark("ts", lateness).select(
        F.window("ts", length, slide).alias("w"), F.explode(tokens("msg_value")).alias("word")
    )
    counts = words.groupBy("w", "word").agg(F.count(F.lit(1)).alias("occurrences")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "occurrences"
    )
    return _latest(records, counts, out, ["window_start", "window_end", "word"])


def window_income(records: DataFrame, out: str, length: str = "9 hours", slide: str = "3 hours",
                  lateness: str = "3650 days") -> DataFrame:
    """Sliding-window order count and revenue by record time."""
    orders = order_values(records).withWatermark("ts", lateness)
    sums = orders.groupBy(F.window("ts", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").cast("decimal(38,2)").alias("income")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders", "income")
    return _latest(records, sums, out, ["window_start", "window_end"])


# --- keyed state -----------------------------------------------------------------------


def device_state_stream(records: DataFrame) -> DataFrame:
    """Per device: records seen and the action of its newest record (by ts, part, offset).

    Kept as a streaming aggregate, whose per-key state lives in the checkpoint
    and is combined partially before the shuffle.
    """
    devices = parse_device_values(of_topic(records, "devices")).valid.where(F.col("msg_key").isNotNull())
    return devices.groupBy(F.col("msg_key").alias("device")).agg(
        F.count(F.lit(1)).alias("records"),
        F.max(F.struct("ts", "part_no", "log_offset", "action")).alias("_last"),
    ).select("device", "records", F.col("_last.action").alias("last_action"))


def device_state(records: DataFrame, out: str) -> DataFrame:
    return _latest(records, device_state_stream(records), out, ["device"])


def keyed_state(stream: DataFrame, key: str, fold: Callable[[dict | None, pd.DataFrame], dict],
                output_schema: str, state_schema: str) -> DataFrame:
    """Fold each batch's rows of a key into that key's state with user code.

    ``fold(state, rows)`` gets the previous state (a dict, or None for a new
    key) and the key's new rows, and returns the new state, which is also the
    output row. Only keys that received rows are emitted, so readers keep the
    latest row per key.
    """
    fields = [f.split()[0] for f in state_schema.split(",")]

    def update(key_tuple, batches, state: GroupState):
        current = dict(zip(fields, state.get)) if state.exists else None
        for rows in batches:
            current = fold(current, rows)
        state.update(tuple(current[f] for f in fields))
        yield pd.DataFrame([{key: key_tuple[0], **current}])

    return stream.groupBy(key).applyInPandasWithState(
        update, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )

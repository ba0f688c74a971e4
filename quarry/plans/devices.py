"""Device, vertex and order records of the message log, processed as batches.

The streaming versions of these jobs live in :mod:`quarry.streaming.jobs`;
they share the parsers of :mod:`quarry.plans.parse`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.parse import distinct_records, is_json_object, parse_device_values, parse_vertex_values
from quarry.plans.traffic import totals_per_phone, traffic
from quarry.session import new_output_dir, prepare
from quarry.sources import topics
from quarry.sources.tables import read_table

DEVICE_COLUMNS = ["part_no", "log_offset", "action", "name", "version", "os", "core", "mail"]


def records(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Distinct records of one topic."""
    prepare(spark)
    return distinct_records(read_table(spark, folder, "topic_records"), topic)


def device_attributes(recs: DataFrame) -> DataFrame:
    """String attributes of JSON objects as a map, with lookups and defaults."""
    valid = recs.where(is_json_object(F.col("msg_value")))
    texts = F.map_filter(F.from_json("msg_value", "map<string,variant>"), lambda k, v: F.schema_of_variant(v) == "STRING")
    attrs = F.transform_values(texts, lambda k, v: v.cast("string"))
    return valid.select("part_no", "log_offset", attrs.alias("attrs")).select(
        "part_no",
        "log_offset",
        "attrs",
        F.coalesce(F.try_element_at("attrs", F.lit("os")), F.lit("unknown")).alias("os"),
        F.map_filter("attrs", lambda k, v: k != "mail").alias("attrs_no_mail"),
        F.size("attrs").alias("n_attrs"),
    )


def device_attribute_map(spark: SparkSession, folder: str) -> DataFrame:
    return device_attributes(records(spark, folder, "devices"))


def device_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid device records as columns (the batch form of the device stream)."""
    return parse_device_values(records(spark, folder, "devices")).valid.select(*DEVICE_COLUMNS)


def index_documents(docs: DataFrame, index: str, fmt: str = "json", id_column: str = "doc_id") -> None:
    """Write documents to an index; ``fmt`` names the connector (a search-index format
    on a cluster, ``json`` files on one machine)."""
    docs.write.mode("append").format(fmt).option("mapping.id", id_column).save(index)


def read_index(spark: SparkSession, index: str, predicate, fmt: str = "json", schema: str | None = None) -> DataFrame:
    """Filtered read of an index; the predicate is pushed to the source where it can be."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(index).where(predicate)


def device_index_filtered_read(spark: SparkSession, folder: str, os_name: str = "android") -> DataFrame:
    """Device documents indexed, then read back with a filter on ``os``."""
    docs = device_rows(spark, folder).select(
        F.concat_ws("-", F.col("part_no").cast("string"), F.col("log_offset").cast("string")).alias("doc_id"),
        "action", "name", "os",
    )
    index = new_output_dir(spark, "device_index")
    index_documents(docs, index)
    return read_index(spark, index, F.col("os") == os_name,
                      schema="doc_id string, action string, name string, os string")


def vertex_table(recs: DataFrame) -> DataFrame:
    """Valid vertex records as ``(label, properties)`` rows."""
    v = parse_vertex_values(recs).valid
    return v.select(
        "part_no", "log_offset", "label",
        F.create_map(F.lit("property1"), F.col("property1").cast("string"),
                     F.lit("property2"), F.col("property2")).alias("properties"),
    )


def load_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex records appended to a vertex table; returns the count per label."""
    out = new_output_dir(spark, "load_vertices")
    vertex_table(records(spark, folder, "vertices")).write.mode("append").parquet(out)
    return spark.read.parquet(out).groupBy("label").agg(F.count(F.lit(1)).alias("vertices"))


def publish_flow_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-phone traffic totals published as keyed JSON records."""
    totals = totals_per_phone(traffic(spark, folder))
    value = F.to_json(F.struct(
        F.col("up_total").alias("up"), F.col("down_total").alias("down"), F.col("total").alias("total")
    ))
    target = new_output_dir(spark, "publish_flow_totals")
    topics.publish_rows(totals, value, F.col("phone"), target)
    return topics.read_records(spark, target).select(F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))



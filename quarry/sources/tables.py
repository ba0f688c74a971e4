"""Reading the raw input tables.

Each raw table is a Parquet dataset ``<folder>/<name>.parquet``. The schemas
are fixed here so a job never infers them from data, and so a scan only reads
the columns the plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "action_log": "line_id bigint, file_name string, line string",
    "access_log": "line_id bigint, server string, line string",
    "traffic_log": "line_id bigint, file_name string, line string",
    "text_lines": "line_id bigint, file_name string, line_no int, line string",
    "friend_lists": "line_id bigint, line string",
    "order_lines": "line_id bigint, file_name string, line string",
    "products": "product_id string, name string, category string, list_price decimal(18,2), updated_at timestamp",
    "ip_rules": "line_no int, line string",
    "topic_records": "topic string, part_no int, log_offset bigint, msg_key string, msg_value string, ts timestamp",
    "mq_messages": "msg_id string, ts timestamp, exchange string, routing_key string, body string, ttl_ms bigint",
    "cell_log": "row_key string, family string, qualifier string, version bigint, value string, op string",
    "ad_log": "line_id bigint, line string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, read with its fixed schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))

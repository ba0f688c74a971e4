"""Web access-log jobs: cleaning, page counts, hours, regions and course items.

Every job reads the raw ``access_log`` lines and the fixed ``ip_rules`` table
from a folder and returns a DataFrame; jobs that publish files write them under
the session's work folder (see :mod:`quarry.session`) or a path given to them.
"""

from __future__ import annotations

import datetime as dt
import hmac
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from quarry.functions.network import first_label, http_host, ipv4_number, last_path_segment
from quarry.functions.text import utc_instant
from quarry.operators.joins import BROADCAST_ROW_LIMIT, range_join, range_lookup
from quarry.operators.relational import by_output_partition, materialize
from quarry.operators.udf import map_partitions
from quarry.operators.windows import rank_all, rank_distributed, top_n_per_group
from quarry.plans.parse import (
    FULL_LINE_FIELDS,
    access_fields,
    parse_access_lines,
    parse_ip_rules,
    request_lines,
    request_time,
)
from quarry.session import new_output_dir, prepare
from quarry.sources.catalog import quarantine
from quarry.sources.files import write_routed, write_text
from quarry.sources.tables import read_table

REGION_DEFAULT = "unknown"


def _access(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "access_log")


def rules(spark: SparkSession, folder: str) -> DataFrame:
    return parse_ip_rules(read_table(spark, folder, "ip_rules"))


# --- typed requests --------------------------------------------------------------------


def load_requests(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Parse access lines; write requests and the quarantine of unusable lines."""
    parsed = parse_access_lines(_access(spark, folder))
    parsed.valid.write.mode("errorifexists").parquet(f"{out}/requests")
    parsed.invalid.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/requests")


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed request table of the valid access lines."""
    return load_requests(spark, folder, new_output_dir(spark, "parse_access_log"))


def clean_web_log_lines(raw: DataFrame) -> DataFrame:
    """Access lines with at least 12 space fields, unchanged."""
    return access_fields(raw).where(F.size("_f") >= FULL_LINE_FIELDS).select("line_id", "line")


def run_clean_web_log(spark: SparkSession, source: str, output: str) -> DataFrame:
    kept = clean_web_log_lines(_access(spark, source))
    write_text(kept, output, ["line"])
    return kept


def clean_web_log(spark: SparkSession, folder: str) -> DataFrame:
    return run_clean_web_log(spark, folder, new_output_dir(spark, "clean_web_log"))


# --- page counts -----------------------------------------------------------------------


def url_hits(raw: DataFrame) -> DataFrame:
    return request_lines(raw).groupBy("url").agg(F.count(F.lit(1)).alias("hits"))


def page_counts_of(raw: DataFrame) -> DataFrame:
    """Hits per URL with a 1-based rank by hits desc, then URL (byte order)."""
    return rank_distributed(url_hits(raw), [F.col("hits").desc(), F.col("url").asc()]).select(
        "url", "hits", "rank"
    )


def run_page_counts(spark: SparkSession, source: str, output: str) -> DataFrame:
    counts = page_counts_of(_access(spark, source))
    counts.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def page_counts(spark: SparkSession, folder: str) -> DataFrame:
    return run_page_counts(spark, folder, new_output_dir(spark, "page_counts"))


def top_pages_of(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the page ranking; each task keeps only its own top n."""
    top = url_hits(raw).orderBy(F.col("hits").desc(), F.col("url").asc()).limit(n)
    return rank_all(top, [F.col("hits").desc(), F.col("url").asc()]).select("url", "hits", "rank")


def run_top_pages(spark: SparkSession, source: str, output: str, n: int = 5) -> DataFrame:
    top = top_pages_of(_access(spark, source), n)
    top.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    return run_top_pages(spark, folder, new_output_dir(spark, "top_pages"))


# --- time ------------------------------------------------------------------------------


def timed_requests(raw: DataFrame) -> DataFrame:
    """``(line_id, request_time)`` of lines with at least 7 fields and a real time."""
    staged = access_fields(raw)
    return staged.where(F.size("_f") >= 7).select(
        "line_id", request_time(F.col("_f")).alias("request_time")
    ).where(F.col("request_time").isNotNull())


def hits_per_hour_of(raw: DataFrame) -> DataFrame:
    return timed_requests(raw).groupBy(F.hour("request_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("hits")
    )


def hits_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Requests by hour of day, all dates pooled."""
    return hits_per_hour_of(_access(spark, folder))


def hits_on_date_of(raw: DataFrame, day: dt.date) -> DataFrame:
    start = dt.datetime(day.year, day.month, day.day)
    end = start + dt.timedelta(days=1)
    t = F.col("request_time")
    return timed_requests(raw).where((t >= utc_instant(start)) & (t < utc_instant(end)))


def hits_on_date(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 3, 17)) -> DataFrame:
    """Request times that fall on one UTC day."""
    return hits_on_date_of(_access(spark, folder), day)


# --- repeats and routing ---------------------------------------------------------------


def distinct_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct line text, with its smallest line_id and number of copies."""
    return _access(spark, folder).groupBy("line").agg(
        F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies")
    )


def routed_lines(raw: DataFrame, marker: str) -> DataFrame:
    route = F.when(F.col("line").contains(F.lit(marker)), F.lit("marked")).otherwise(F.lit("other"))
    return raw.select("line_id", route.alias("route"), "line")


def write_routed_log(spark: SparkSession, folder: str, marker: str = "shop.example") -> DataFrame:
    """Every line to route ``marked`` or ``other``, each route its own text output."""
    routed = routed_lines(_access(spark, folder), marker)
    out = new_output_dir(spark, "write_routed_log")
    write_routed(routed, F.col("route"), out)
    return routed


# --- addresses and regions -------------------------------------------------------------


def ip_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every access line's first field and its IPv4 number (NULL when not an address)."""
    raw = _access(spark, folder)
    ip = F.substring_index("line", " ", 1)
    return raw.select("line_id", ip.alias("client_ip"), ipv4_number(ip).alias("ip_number"))


def requests_with_numbers(raw: DataFrame) -> DataFrame:
    return request_lines(raw).withColumn("ip_number", ipv4_number(F.col("client_ip")))


def region_lookup_of(raw: DataFrame, rule_table: DataFrame) -> DataFrame:
    return range_lookup(
        requests_with_numbers(raw), rule_table, "ip_number", "lo", "hi", "province", REGION_DEFAULT
    )


def ip_region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each request line labelled with its IP range's province, or ``unknown``."""
    return region_lookup_of(_access(spark, folder), rules(spark, folder)).select(
        "line_id", "ip_number", "province"
    )


def ip_range_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Inner range join of request IPs to rules; every match returned."""
    points = requests_with_numbers(_access(spark, folder)).where(F.col("ip_number").isNotNull())
    return range_join(points, rules(spark, folder), "ip_number", "lo", "hi").select(
        "line_id", "ip_number", "lo", "hi", "province"
    )


def hits_by_region_of(raw: DataFrame, rule_table: DataFrame, keep_unknown: bool = True) -> DataFrame:
    """Requests per province, ranked by hits then province.

    With ``keep_unknown`` requests matching no rule count for ``unknown``;
    without it they are left out, as an inner range join would.
    """
    labelled = region_lookup_of(raw, rule_table)
    if not keep_unknown:
        labelled = labelled.where(F.col("province") != REGION_DEFAULT)
    counts = labelled.groupBy("province").agg(F.count(F.lit(1)).alias("hits"))
    return rank_all(counts, [F.col("hits").desc(), F.col("province").asc()]).withColumn(
        "rank", F.col("rank").cast("int")
    )


def run_hits_by_region(spark: SparkSession, source: str, jdbc_url: str, table: str = "hits_by_region") -> DataFrame:
    """Count requests per region and overwrite them into a database table."""
    from quarry.sources.jdbc import read_jdbc, write_jdbc

    result = hits_by_region_of(_access(spark, source), rules(spark, source))
    write_jdbc(result, jdbc_url, table, mode="overwrite")
    return read_jdbc(spark, jdbc_url, table)


def hits_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per IP province, most first, unknown included."""
    from quarry.sources.jdbc import embedded_url

    url = embedded_url(new_output_dir(spark, "hits_by_region"))
    return run_hits_by_region(spark, folder, url)


#: Dotted IPv4 text as a number, NULL for anything else.
IP_NUMBER_SQL = r"""
    CASE WHEN ip RLIKE r'^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z' AND forall(split(ip, r'\.'), x -> try_cast(x AS BIGINT) <= 255)
         THEN aggregate(split(ip, r'\.'), 0L, (n, x) -> n * 256 + CAST(x AS BIGINT)) END"""


def _register_region_join(spark: SparkSession, rule_table: DataFrame, name: str, shift: int = 12) -> str:
    """The region function over rules of any number: a query that calls it joins them by blocks of ``2^shift`` addresses."""
    block = F.explode(F.sequence(F.shiftright("lo", shift), F.shiftright("hi", shift))).alias("block")
    materialize(rule_table.where("lo <= hi").select(block, F.struct("lo", "hi", "province").alias("rule")).groupBy("block").agg(
        F.collect_list("rule").alias("rules"))).createOrReplaceTempView(f"{name}_rules")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}_number(ip STRING) RETURNS BIGINT RETURN {IP_NUMBER_SQL}")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}_among(number BIGINT, rules ARRAY<STRUCT<lo: BIGINT, hi: BIGINT, province: STRING>>)
        RETURNS STRING RETURN coalesce(get(filter(rules, r -> number BETWEEN r.lo AND r.hi), 0).province, '{REGION_DEFAULT}')""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}_of(number BIGINT) RETURNS STRING RETURN {name}_among(
          number, (SELECT any_value(rules) FROM {name}_rules WHERE block = shiftright(number, {shift})))""")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(ip STRING) RETURNS STRING RETURN {name}_of({name}_number(ip))")
    return name


def register_region_function(spark: SparkSession, rule_table: DataFrame, name: str = "ip_province",
                             max_rows: int = BROADCAST_ROW_LIMIT) -> str:
    """Register a SQL function mapping a dotted IP to its province.

    Up to ``max_rows`` rules are collected once and broadcast; the function is
    then an Arrow-batched pandas UDF doing a binary search per batch. More rules
    stay a distributed table that the function looks up by a join. Either way it
    answers exactly as the range lookup does.
    """

    if rule_table.limit(max_rows + 1).count() > max_rows:
        return _register_region_join(spark, rule_table, name)
    rows = rule_table.select("lo", "hi", "province").orderBy("lo").collect()
    bc = spark.sparkContext.broadcast(
        (
            np.array([r["lo"] for r in rows], dtype=np.int64),
            np.array([r["hi"] for r in rows], dtype=np.int64),
            np.array([r["province"] for r in rows], dtype=object),
        )
    )

    def to_number(ip: pd.Series) -> np.ndarray:
        parts = ip.str.extract(r"^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)\Z")
        octets = parts.apply(pd.to_numeric, errors="coerce").to_numpy(dtype="float64")
        ok = ~np.isnan(octets).any(axis=1) & (np.nan_to_num(octets, nan=256.0) <= 255).all(axis=1)
        weights = np.array([1 << 24, 1 << 16, 1 << 8, 1], dtype="float64")
        number = np.nan_to_num(octets, nan=0.0) @ weights
        return np.where(ok, number, -1).astype("int64")

    @pandas_udf(StringType())
    def ip_province(ip: pd.Series) -> pd.Series:
        lo, hi, label = bc.value
        num = to_number(ip)
        idx = np.searchsorted(lo, num, side="right") - 1
        ok = (num >= 0) & (idx >= 0)
        safe = np.clip(idx, 0, max(len(lo) - 1, 0))
        if len(lo):
            ok &= num <= hi[safe]
            result = np.where(ok, label[safe], REGION_DEFAULT)
        else:
            result = np.full(len(num), REGION_DEFAULT, dtype=object)
        return pd.Series(result, dtype=object)

    spark.udf.register(name, ip_province)
    return name


def ip_region_sql_function(spark: SparkSession, folder: str) -> DataFrame:
    """The registered SQL function applied to the client IP of every request line."""
    name = register_region_function(spark, rules(spark, folder))
    request_lines(_access(spark, folder)).createOrReplaceTempView("request_lines")
    return spark.sql(f"SELECT line_id, {name}(client_ip) AS province FROM request_lines")


# --- course items ----------------------------------------------------------------------

COURSE_DOMAIN = ".learn.example"


def course_visits(raw: DataFrame) -> DataFrame:
    """Requests for course URLs with their subject and item."""
    url = F.col("url")
    host = http_host(url)
    return request_lines(raw).where(url.startswith("http://") & host.endswith(COURSE_DOMAIN)).select(
        first_label(host).alias("subject"), last_path_segment(url).alias("item")
    )


def top_items(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` most visited items overall, ties by item."""
    counts = course_visits(_access(spark, folder)).groupBy("item").agg(F.count(F.lit(1)).alias("hits"))
    top = counts.orderBy(F.col("hits").desc(), F.col("item").asc()).limit(n)
    return rank_all(top, [F.col("hits").desc(), F.col("item").asc()]).withColumn("rank", F.col("rank").cast("int"))


def top_items_by_subject_of(raw: DataFrame, n: int = 3) -> DataFrame:
    counts = course_visits(raw).groupBy("subject", "item").agg(F.count(F.lit(1)).alias("hits"))
    return top_n_per_group(counts, ["subject"], [F.col("hits").desc(), F.col("item").asc()], n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def run_top_items_by_subject(spark: SparkSession, source: str, output: str, n: int = 3) -> DataFrame:
    top_items_by_subject_of(_access(spark, source), n).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def top_items_by_subject(spark: SparkSession, folder: str) -> DataFrame:
    """The three most visited items within each subject."""
    return run_top_items_by_subject(spark, folder, new_output_dir(spark, "top_items_by_subject"))


def approx_unique_visitors_per_url(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Exact hits and a HyperLogLog estimate of distinct client addresses per URL.

    The sketch starts small, so URLs with few visitors take little memory. It
    ignores empty text, so each address gets a letter in front.
    """
    address = F.concat(F.lit("a"), "client_ip")
    return request_lines(_access(spark, folder)).groupBy("url").agg(
        F.count(F.lit(1)).alias("hits"),
        F.greatest(F.lit(1), F.hll_sketch_estimate(F.hll_sketch_agg(address, lg_k))).cast("bigint").alias("visitors"),
    )


# --- daily load ------------------------------------------------------------------------


def load_access_day(spark: SparkSession, source: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Parse, label regions and store requests partitioned by UTC date.

    Partitions are overwritten dynamically: a rerun replaces the dates it
    loads and leaves the others in place.
    """
    parsed = parse_access_lines(_access(spark, source))
    numbered = parsed.valid.withColumn("ip_number", ipv4_number(F.col("client_ip")))
    labelled = range_lookup(numbered, rules(spark, source), "ip_number", "lo", "hi", "province", REGION_DEFAULT)
    rows = labelled.select(
        "line_id",
        F.to_date("request_time").alias("request_date"),
        "request_time",
        "client_ip",
        "url",
        "status",
        "province",
    )
    by_output_partition(rows, "request_date").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("request_date").parquet(table_path)
    quarantine(parsed.invalid, quarantine_path)
    return spark.read.parquet(table_path)


def access_log_etl(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_dir(spark, "access_log_etl")
    table = load_access_day(spark, folder, f"{out}/requests", f"{out}/quarantine")
    return table.select("line_id", "request_date", "request_time", "client_ip", "url", "status", "province")


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per HTTP status among valid request lines that carry a status."""
    parsed = parse_access_lines(_access(spark, folder)).valid
    return parsed.where(F.col("status").isNotNull()).groupBy("status").agg(F.count(F.lit(1)).alias("hits"))


# --- sharing -------------------------------------------------------------------------------

SHARE_COLUMNS = "line_id bigint, client string, request_time timestamp, method string, page string, status int, bytes bigint"


def pseudonymize(requests: DataFrame, key: bytes) -> DataFrame:
    """Requests with a keyed code (HMAC-SHA-256) for the client address, and pages without query or fragment.

    Equal addresses get equal codes, which nobody can compute without ``key``.
    Each partition prepares the keyed hash once and codes each address of a
    batch once.
    """
    def coded(_: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed = hmac.new(key, digestmod="sha256")

        def code(address: str) -> str:
            one = keyed.copy()
            one.update(address.encode())
            return one.hexdigest()

        for batch in batches:
            held = batch["client"].dictionary_encode()
            codes = pa.array([code(address) for address in held.dictionary.to_pylist()], pa.string())
            yield batch.set_column(batch.schema.get_field_index("client"), "client", codes.take(held.indices))

    shared = requests.select("line_id", F.col("client_ip").alias("client"), "request_time", "method",
                             F.regexp_extract("url", r"^[^?#]*", 0).alias("page"), "status", "bytes")
    return map_partitions(shared, coded, SHARE_COLUMNS, arrow=True)


def pseudonymized_requests(spark: SparkSession, folder: str, key: bytes = b"log-share-1") -> DataFrame:
    """The access log in a form fit for sharing."""
    return pseudonymize(parse_access_lines(_access(spark, folder)).valid, key)

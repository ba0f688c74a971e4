"""Order-line jobs: parsing, enrichment with the product catalogue, rankings.

Order lines arrive as CSV text files with a header line per file; the product
catalogue is a small dimension table in which a product may have several
versions. The current version of a product is its latest ``updated_at``,
ties broken by the smallest name, then the smallest category (NULL last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import geometric_mean, observe_totals
from quarry.operators.joins import anti_join, cogroup, enrich_broadcast, one_row_per_key, semi_join
from quarry.operators.windows import top_n_per_group
from quarry.plans.parse import order_file_day, parse_order_lines, parse_order_values, tag_order_lines
from quarry.session import new_output_dir, prepare
from quarry.sources.tables import read_table

ORDER_COLUMNS = ["line_id", "order_id", "user_id", "product_id", "price", "quantity"]
def current_product_order() -> list:
    """Latest update first; among equal updates the smallest name, then the smallest category, NULL last."""
    return [F.col("updated_at").desc(), F.col("name").asc_nulls_last(), F.col("category").asc_nulls_last()]


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid parsed order lines (with the file each came from)."""
    prepare(spark)
    return parse_order_lines(read_table(spark, folder, "order_lines")).valid


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products")


def current_products(catalogue: DataFrame) -> DataFrame:
    """One row per product id: its current version."""
    return one_row_per_key(catalogue, ["product_id"], current_product_order())


def load_order_lines(spark: SparkSession, source: str, output: str) -> DataFrame:
    parsed = parse_order_lines(read_table(spark, source, "order_lines"))
    parsed.valid.select(*ORDER_COLUMNS).write.mode("errorifexists").parquet(f"{output}/lines")
    parsed.invalid.select("line_id", "line").write.mode("errorifexists").parquet(f"{output}/quarantine")
    return spark.read.parquet(f"{output}/lines")


def parse_order_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines; headers skipped, malformed lines quarantined."""
    return load_order_lines(spark, folder, new_output_dir(spark, "parse_order_lines"))


def enrich(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each line once, with the current name and category of its product (NULL on a miss)."""
    dim = catalogue.select("product_id", "name", "category", "updated_at")
    return enrich_broadcast(lines, dim, ["product_id"], current_product_order()).drop("updated_at")


def run_enrich_order_lines(spark: SparkSession, source: str, output: str) -> DataFrame:
    enriched = enrich(order_lines(spark, source), products(spark, source)).select(
        "line_id", "order_id", "product_id", "quantity", "name", "category"
    )
    enriched.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def enrich_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return run_enrich_order_lines(spark, folder, new_output_dir(spark, "enrich_order_lines"))


def largest_lines(enriched: DataFrame, n: int = 3) -> DataFrame:
    """Per order, its ``n`` largest lines by amount, then name (NULL last), then line id."""
    amounts = enriched.withColumn("amount", (F.col("price") * F.col("quantity")).cast("decimal(18,2)"))
    ranked = top_n_per_group(
        amounts, ["order_id"], [F.col("amount").desc(), F.col("name").asc_nulls_last(), F.col("line_id").asc()], n
    )
    return ranked.select("order_id", "line_id", "product_id", "name", "amount", F.col("rank").cast("int"))


def run_top_order_lines(spark: SparkSession, source: str, output: str, n: int = 3) -> DataFrame:
    largest_lines(enrich(order_lines(spark, source), products(spark, source)), n) \
        .write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def top_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return run_top_order_lines(spark, folder, new_output_dir(spark, "top_order_lines"))


def mean_quantity_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and truncated integer mean quantity per product."""
    return order_lines(spark, folder).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.expr("sum(quantity) div count(quantity)").cast("bigint").alias("mean_quantity"),
    )


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines whose product id is not in the catalogue."""
    known = products(spark, folder).select("product_id").distinct()
    return anti_join(order_lines(spark, folder), known, "product_id").select(*ORDER_COLUMNS)


def lines_of_top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    top = (
        lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
        .orderBy(F.col("_lines").desc(), F.col("product_id").asc()).limit(n).select("product_id")
    )
    return semi_join(lines, top, "product_id", known_rows=n)


def order_lines_of_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the ten products found on most lines."""
    return lines_of_top_products(order_lines(spark, folder)).select(*ORDER_COLUMNS)


def order_product_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per product id in orders or catalogue: its ordered quantities and catalogue names."""
    catalogue = products(spark, folder).select(
        "product_id", F.when(F.col("name").isNotNull(), F.array("name")).otherwise(
            F.array().cast("array<string>")).alias("_names"))
    named = catalogue.select("product_id", F.explode_outer("_names").alias("name"))
    return cogroup(
        [order_lines(spark, folder), named], "product_id", ["quantity", "name"], ["quantities", "names"]
    )


def products_in_both_halves(spark: SparkSession, folder: str, first_day: str = "2026-03-01",
                            split_day: str = "2026-03-16") -> DataFrame:
    """Products with a valid line in a file dated from ``first_day`` to before ``split_day`` and one on or after it."""
    lines = order_lines(spark, folder).withColumn("_day", order_file_day(F.col("file_name")))
    halves = lines.where(F.col("_day") >= F.lit(first_day).cast("date")).select(
        "product_id", (F.col("_day") >= F.lit(split_day).cast("date")).alias("_late")
    )
    return halves.groupBy("product_id").agg(
        F.count_if(~F.col("_late")).alias("_early_n"), F.count_if(F.col("_late")).alias("_late_n")
    ).where((F.col("_early_n") > 0) & (F.col("_late_n") > 0)).select("product_id")


def product_mentions_union(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids of order files and of the order stream, stacked with duplicates."""
    from_files = order_lines(spark, folder).select(F.lit("file").alias("source"), "product_id")
    records = read_table(spark, folder, "topic_records").where(F.col("topic") == "orders")
    distinct = records.dropDuplicates(["topic", "part_no", "log_offset"])
    five = distinct.select(F.split("msg_value", " ", -1).alias("_f")).where(F.size("_f") == 5)
    from_stream = five.select(F.lit("stream").alias("source"), F.col("_f")[3].alias("product_id"))
    return from_files.unionByName(from_stream)


def order_ingest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of header, valid and invalid lines, observed while the parsed rows are written.

    The lines are tagged in one pass; the metrics are gathered by an
    observation on that pass, and the same pass writes the valid rows.
    """
    tagged = tag_order_lines(read_table(spark, folder, "order_lines"))
    observed, obs = observe_totals(tagged, "order_ingest", {
        "lines": F.count(F.lit(1)),
        "header_lines": F.count_if(F.col("kind") == "header"),
        "valid_lines": F.count_if(F.col("kind") == "valid"),
        "invalid_lines": F.count_if(F.col("kind") == "invalid"),
        "total_quantity": F.coalesce(F.sum(F.when(F.col("kind") == "valid", F.col("quantity"))), F.lit(0))
        .cast("bigint"),
    })
    out = new_output_dir(spark, "order_ingest_metrics")
    observed.where(F.col("kind") == "valid").select(*ORDER_COLUMNS).write.mode("errorifexists").parquet(out)
    metrics = obs.get
    return spark.createDataFrame(
        [(metrics["lines"], metrics["header_lines"], metrics["valid_lines"], metrics["invalid_lines"],
          metrics["total_quantity"])],
        "lines bigint, header_lines bigint, valid_lines bigint, invalid_lines bigint, total_quantity bigint",
    )


def category_revenue_where_join(spark: SparkSession, folder: str, category: str = "phones") -> DataFrame:
    """Revenue and line count of one category, written as SQL with the join in ``WHERE``."""
    order_lines(spark, folder).createOrReplaceTempView("valid_order_lines")
    current_products(products(spark, folder)).createOrReplaceTempView("current_products")
    return spark.sql(
        CATEGORY_REVENUE_SQL, args={"category": category}
    )


# The join condition sits in WHERE with no ON; Catalyst turns it into an equi-join.
CATEGORY_REVENUE_SQL = """
SELECT count(*) AS lines,
       CAST(sum(l.price * l.quantity) AS DECIMAL(38,2)) AS revenue
FROM valid_order_lines l, current_products p
WHERE l.product_id = p.product_id AND p.category = :category
"""


def stream_order_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid ``orders`` records of the topic table, parsed (batch form)."""
    records = read_table(spark, folder, "topic_records").where(F.col("topic") == "orders")
    return parse_order_values(records.dropDuplicates(["topic", "part_no", "log_offset"])).valid


def geometric_mean_price(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and the geometric mean of their prices per category."""
    vals = stream_order_values(spark, folder)
    return vals.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), geometric_mean(F.col("price")).alias("geo_mean")
    )

"""Sales jobs over order lines: reports per product and with subtotals, customer scores, products bought together, order documents."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import PAIR_BLOCK, enrich_broadcast, enrich_shuffle, pairs_within
from quarry.operators.relational import materialize, row_index
from quarry.operators.udf import write_partitions
from quarry.operators.windows import top_n_per_group
from quarry.plans.orders import current_product_order, order_lines, products
from quarry.plans.parse import order_file_day
from quarry.session import new_output_dir
from quarry.sources.documents import DocumentWriter, stored_documents

AMOUNT = "price * quantity"


def sales_per_product(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Lines, quantity and revenue of every catalogue product, zero for those never sold.

    Lines are summed per product before the join, so a product on most lines is
    one row in it.
    """
    sums = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum(F.expr(AMOUNT)).cast("decimal(38,2)").alias("revenue"))
    report = enrich_shuffle(sums, catalogue, ["product_id"], current_product_order(), keep_dim=True)
    return report.select("product_id", "name", "category", *[
        F.coalesce(c, F.lit(0).cast(report.schema[c].dataType)).alias(c) for c in ("lines", "quantity", "revenue")])


def product_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of every catalogue product, those never sold included."""
    return sales_per_product(order_lines(spark, folder), products(spark, folder))


LEVELS = ["day_category", "day", "category", "total"]


def sales_levels(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Lines, orders, buyers and revenue per day and category, per day, per category and overall.

    ``level`` tells a subtotal from lines without a day or category, as both have
    NULL there. Lines are summed per order first, and every order and buyer is
    then counted once per level by a key of its own, so the one row of the total
    is not the work of one task.
    """
    order_day = order_file_day(F.col("file_name")).alias("order_day")
    named = enrich_broadcast(lines, catalogue, ["product_id"], current_product_order())
    sums = named.groupBy(order_day, "category", "order_id", "user_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.expr(AMOUNT)).alias("revenue"))
    by_level = sums.groupingSets([["order_day", "category"], ["order_day"], ["category"], []], "order_day", "category").agg(
        F.grouping_id().cast("int").alias("without"), F.sum("lines").alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("buyers"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    return by_level.select(F.array(*map(F.lit, LEVELS))[F.col("without")].alias("level"), "order_day", "category",
                           "lines", "orders", "buyers", "revenue")


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales report with subtotals by day and by category."""
    return sales_levels(order_lines(spark, folder), products(spark, folder))


def score_of(df: DataFrame, column: str, scores: int = 5) -> Column:
    """Score of ``column`` from 1 to ``scores`` by the share of rows with a smaller value; equal values score alike.

    A value scores more than k when at least k parts of the rows, out of
    ``scores``, are smaller, that is when it exceeds the last row of the k-th
    part. So the rows are sorted once, and only the values at those few places
    are fetched.
    """
    place = F.col("place") + 1
    ends = [F.expr(f"({k} * total + {scores - 1}) DIV {scores}") for k in range(1, scores)]
    passed = sum((place == end).cast("int") for end in ends)
    bounds = row_index(df.select(column), [column], "place", total="total").select(column, passed.alias("passed")).where("passed > 0")
    return sum((F.when(F.col(column) > F.lit(value), passed).otherwise(0) for value, passed in bounds.collect()), F.lit(1))


BEFORE_ALL_DAYS = -(2**31)


def score_customers(lines: DataFrame) -> DataFrame:
    """Last day, orders and spend of every buyer, each with its score from 1 to 5; a buyer without a day scores as the earliest."""
    buyers = materialize(lines.groupBy("user_id").agg(
        F.max(order_file_day(F.col("file_name"))).alias("last_day"), F.count_distinct("order_id").alias("orders"),
        F.sum(F.expr(AMOUNT)).cast("decimal(38,2)").alias("spend"),
    ).withColumn("day_number", F.coalesce(F.unix_date("last_day"), F.lit(BEFORE_ALL_DAYS))))
    return buyers.select(
        "user_id", "last_day", "orders", "spend", score_of(buyers, "day_number").alias("recency_score"),
        score_of(buyers, "orders").alias("frequency_score"), score_of(buyers, "spend").alias("spend_score"))


def customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Customer value report: how recently, how often and for how much each buyer bought."""
    return score_customers(order_lines(spark, folder))


def bought_together(lines: DataFrame, n: int = 5, block: int = PAIR_BLOCK) -> DataFrame:
    """For each product the ``n`` others that are in most of its orders, and in which share of them."""
    held = materialize(lines.select("order_id", "product_id").distinct())
    pairs = pairs_within(held, "order_id", "product_id", ("product_id", "other_product_id"), block)
    counts = pairs.groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("orders"))
    mirrored = counts.select(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"), "orders")
    best = top_n_per_group(counts.unionByName(mirrored), ["product_id"], [F.desc("orders"), F.asc("other_product_id")], n)
    totals = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("total"))
    return best.join(totals, "product_id").select(
        "product_id", "other_product_id", "orders", (F.col("orders") / F.col("total")).alias("share"), F.col("rank").cast("int"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the five others most often found in the same order."""
    return bought_together(order_lines(spark, folder))


def order_documents(lines: DataFrame) -> DataFrame:
    """One document per order: its lines as written, in line order, and their total."""
    items = F.array_sort(F.collect_list(F.struct("line_id", "product_id", "price", "quantity")))
    return lines.groupBy("order_id").agg(
        F.transform(items, lambda x: F.struct(x.product_id.alias("product_id"), x.price.alias("price"), x.quantity.alias("quantity"))).alias("items"),
        F.sum(F.expr(AMOUNT)).cast("decimal(38,2)").alias("total"))


def deliver(docs: DataFrame, open_writer: Callable[[int], object]) -> int:
    """Hand all documents to the caller's writer, opened once per partition; returns how many."""
    return write_partitions(docs, open_writer)


def _open_folder(folder: str, delivery: int, partition: int) -> DocumentWriter:
    return DocumentWriter(folder, delivery)


def deliver_order_documents(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Put a document per order into the store in folder ``store``, and return what it holds then."""
    store = store or new_output_dir(spark, "order_documents")
    deliver(order_documents(order_lines(spark, folder)), partial(_open_folder, store, time.time_ns()))
    return stored_documents(spark, store, "order_id")

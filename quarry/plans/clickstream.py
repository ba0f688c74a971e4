"""Clickstream jobs: hot categories, sessions, page flow, daily counts.

The raw ``action_log`` holds one underscore-separated line per user action;
:func:`quarry.plans.parse.parse_action_lines` turns it into the actions table
and every job here starts from its valid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import semi_join
from quarry.operators.relational import by_output_partition, hash_sample, materialize, slice_rows
from quarry.operators.windows import adjacent_pairs, rank_all, top_n_per_group
from quarry.plans.parse import parse_action_lines
from quarry.session import new_output_dir, prepare
from quarry.sources.tables import read_table


def actions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid parsed actions of the raw clickstream in ``folder``."""
    prepare(spark)
    return parse_action_lines(read_table(spark, folder, "action_log")).valid


ACTION_COLUMNS = [
    "line_id", "action_date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
    "pay_category_ids", "pay_product_ids", "city_id",
]


def load_actions(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse the clickstream: actions partitioned by date, bad lines to quarantine."""
    prepare(spark)
    parsed = parse_action_lines(read_table(spark, source, "action_log"))
    by_output_partition(parsed.valid.select(*ACTION_COLUMNS), "action_date") \
        .write.mode("errorifexists").partitionBy("action_date").parquet(f"{output}/actions")
    parsed.invalid.write.mode("errorifexists").parquet(f"{output}/quarantine")
    return spark.read.parquet(f"{output}/actions")


def parse_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The typed actions table, written partitioned by date and read back."""
    return load_actions(spark, folder, new_output_dir(spark, "parse_actions")).select(*ACTION_COLUMNS)


def action_kind(df: DataFrame) -> Column:
    """``click``, else ``order``, else ``pay``, else ``search``, else ``other``."""
    return (
        F.when(F.col("click_category_id").isNotNull(), F.lit("click"))
        .when(F.col("order_category_ids").isNotNull(), F.lit("order"))
        .when(F.col("pay_category_ids").isNotNull(), F.lit("pay"))
        .when(F.col("search_keyword").isNotNull(), F.lit("search"))
        .otherwise(F.lit("other"))
    )


# --- hot categories --------------------------------------------------------------------


def category_counts(acts: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category in one pass over the actions.

    A line adds to one kind only: a click, else each listed order category,
    else each listed payment category. Repeated ids count each time.
    """
    kind = action_kind(acts)
    cats = (
        F.when(kind == "click", F.array(F.col("click_category_id")))
        .when(kind == "order", F.col("order_category_ids"))
        .when(kind == "pay", F.col("pay_category_ids"))
    )
    exploded = acts.select(kind.alias("kind"), F.explode(cats).alias("category_id"))
    return exploded.groupBy("category_id").agg(
        F.count_if(F.col("kind") == "click").alias("click_count"),
        F.count_if(F.col("kind") == "order").alias("order_count"),
        F.count_if(F.col("kind") == "pay").alias("pay_count"),
    )


def hot_order() -> list[Column]:
    """Clicks, then orders, then payments, all descending; category id breaks ties."""
    return [
        F.col("click_count").desc(), F.col("order_count").desc(), F.col("pay_count").desc(),
        F.col("category_id").asc(),
    ]


def rank_hot_categories(acts: DataFrame, n: int | None = 10) -> DataFrame:
    """Categories ranked by clicks, then orders, then payments; the first ``n`` kept."""
    counts = category_counts(acts).where(F.col("category_id").isNotNull())
    top = counts.orderBy(*hot_order()).limit(n) if n is not None else counts
    return rank_all(top, hot_order()).select(
        "category_id", "click_count", "order_count", "pay_count", F.col("rank").cast("int")
    )


def run_hot_categories(spark: SparkSession, source: str, output: str, n: int = 10) -> DataFrame:
    result = rank_hot_categories(actions(spark, source), n)
    result.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def hot_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 categories by clicks, then orders, then payments."""
    return run_hot_categories(spark, folder, new_output_dir(spark, "hot_categories"))


def sessions_of_hot_categories(acts: DataFrame, n: int = 10, k: int = 10) -> DataFrame:
    """For each top-``n`` category, its ``k`` sessions with most clicks.

    One aggregation with a rollup over (category, session) gives both the
    category totals that rank the categories and the clicks per session. The
    aggregate (one row per category and clicking session, far smaller than
    the clickstream) is materialized, so the actions are read and parsed once.
    """
    kind = action_kind(acts)
    cats = (
        F.when(kind == "click", F.array(F.col("click_category_id")))
        .when(kind == "order", F.col("order_category_ids"))
        .when(kind == "pay", F.col("pay_category_ids"))
    )
    exploded = acts.select(
        kind.alias("kind"), F.explode(cats).alias("category_id"),
        F.when(kind == "click", F.col("session_id")).alias("session_id"),
    ).where(F.col("category_id").isNotNull())
    both = materialize(exploded.rollup("category_id", "session_id").agg(
        F.count_if(F.col("kind") == "click").alias("click_count"),
        F.count_if(F.col("kind") == "order").alias("order_count"),
        F.count_if(F.col("kind") == "pay").alias("pay_count"),
        F.grouping_id().alias("_level"),
    ))
    categories = both.where(F.col("_level") == 1).drop("session_id", "_level")
    top = categories.orderBy(*hot_order()).limit(n).select("category_id")
    sessions = both.where((F.col("_level") == 0) & F.col("session_id").isNotNull() & (F.col("click_count") > 0))
    counts = semi_join(sessions, top, "category_id", known_rows=n).select(
        "category_id", "session_id", F.col("click_count").alias("clicks")
    )
    ranked = top_n_per_group(counts, ["category_id"], [F.col("clicks").desc(), F.col("session_id").asc()], k)
    return ranked.select("category_id", "session_id", "clicks", F.col("rank").cast("int"))


def run_hot_category_sessions(spark: SparkSession, source: str, output: str) -> DataFrame:
    sessions_of_hot_categories(actions(spark, source)).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def hot_category_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return run_hot_category_sessions(spark, folder, new_output_dir(spark, "hot_category_sessions"))


# --- page flow -------------------------------------------------------------------------


def page_moves(acts: DataFrame, keep_last: bool = False) -> DataFrame:
    """Every action's page and that of the next one of its session, by time then line id."""
    return adjacent_pairs(
        acts, "session_id", ["action_time", "line_id"], "page_id", ("from_page", "to_page"), keep_last
    )


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Number of moves for each (from_page, to_page)."""
    return page_moves(actions(spark, folder)).groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("moves")
    )


def conversion_rates(acts: DataFrame, path: list[int]) -> DataFrame:
    """For each step a -> b of ``path``: direct moves a -> b divided by all visits to a.

    Moves are formed over all pages before the path filter; a step without
    moves gives no row. Every action is in one pair, a session's last one too,
    so the pairs' counts by first page add up to its visits.
    """
    steps = list(zip(path[:-1], path[1:]))
    step_cond = None
    for a, b in steps:
        c = (F.col("from_page") == a) & (F.col("to_page") == b)
        step_cond = c if step_cond is None else step_cond | c
    counts = page_moves(acts, keep_last=True).where(F.col("from_page").isin(path[:-1])) \
        .groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves"))
    visits = F.sum("moves").over(Window.partitionBy("from_page"))
    return counts.withColumn("visits", visits).where(step_cond).select(
        "from_page", "to_page", "moves", "visits", (F.col("moves") / F.col("visits")).alias("rate")
    )


def run_page_conversion(spark: SparkSession, source: str, output: str, path: list[int] | None = None) -> DataFrame:
    rates = conversion_rates(actions(spark, source), path or list(range(1, 8)))
    rates.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Single-step conversion rates along pages 1 to 7."""
    return run_page_conversion(spark, folder, new_output_dir(spark, "page_conversion"))


# --- counts, samples and slices --------------------------------------------------------


def daily_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    acts = actions(spark, folder)
    return acts.groupBy("action_date", action_kind(acts).alias("kind")).agg(F.count(F.lit(1)).alias("actions"))


def sample_actions(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """About a tenth of the actions, each kept independently; repeatable with the seed."""
    acts = actions(spark, folder).select("line_id", "user_id", "session_id", "page_id", "action_time")
    return hash_sample(acts, "line_id", fraction, seed)


def slice_actions(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Each action tagged with one of ``n`` contiguous slices in line order."""
    return slice_rows(actions(spark, folder).select("line_id"), [F.col("line_id")], n)


def order_list_features(spark: SparkSession, folder: str) -> DataFrame:
    """Length, distinct count, ends, sum and descending order of each order or payment list."""
    acts = actions(spark, folder).where(
        F.col("order_category_ids").isNotNull() | F.col("pay_category_ids").isNotNull()
    )
    ids = F.coalesce(F.col("order_category_ids"), F.col("pay_category_ids"))
    return acts.select("line_id", ids.alias("ids")).select(
        "line_id",
        F.size("ids").alias("n_ids"),
        F.size(F.array_distinct("ids")).alias("n_distinct"),
        F.col("ids")[0].alias("first_id"),
        F.element_at("ids", -1).alias("last_id"),
        F.aggregate("ids", F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("id_sum"),
        F.sort_array("ids", asc=False).alias("ids_desc"),
    )


def action_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product id named by a click, order or payment, with its list position."""
    acts = actions(spark, folder)
    lists = F.array(
        F.struct(F.lit("click").alias("kind"),
                 F.when(F.col("click_product_id").isNotNull(), F.array("click_product_id")).alias("ids")),
        F.struct(F.lit("order").alias("kind"), F.col("order_product_ids").alias("ids")),
        F.struct(F.lit("pay").alias("kind"), F.col("pay_product_ids").alias("ids")),
    )
    per_kind = acts.select("line_id", F.explode(lists).alias("l")).select("line_id", "l.kind", "l.ids")
    return per_kind.select("line_id", "kind", F.posexplode("ids").alias("pos", "product_id")).select(
        "line_id", "kind", (F.col("pos") + 1).cast("int").alias("position"), "product_id"
    )


def daily_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users and sessions with at least one valid action on each day."""
    return actions(spark, folder).groupBy("action_date").agg(
        F.countDistinct("user_id").alias("users"), F.countDistinct("session_id").alias("sessions")
    )


def top_search_keywords(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most searched keywords (exact text), ties by keyword, with their rank."""
    counts = actions(spark, folder).where(F.col("search_keyword").isNotNull()).groupBy(
        F.col("search_keyword").alias("keyword")).agg(F.count(F.lit(1)).alias("searches"))
    top = counts.orderBy(F.col("searches").desc(), F.col("keyword").asc()).limit(n)
    return rank_all(top, [F.col("searches").desc(), F.col("keyword").asc()]).withColumn(
        "rank", F.col("rank").cast("int"))

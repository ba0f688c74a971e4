"""Products that users are likely to buy next, learned from what all users clicked, ordered and paid for."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import materialize, row_index
from quarry.plans.clickstream import actions

# How much more an order and a payment say about a user's taste than a click.
CLICK, ORDER, PAYMENT = 1.0, 3.0, 5.0

USERS_PER_BLOCK = 50_000


def interest(acts: DataFrame) -> DataFrame:
    """How often each user clicked, ordered or paid for each product, by weight, and whether they ever paid."""
    def weighed(ids: str, weight: float) -> DataFrame:
        return acts.select("user_id", F.explode(ids).alias("product_id"), F.lit(weight).alias("weight"))

    clicked = acts.where("click_product_id IS NOT NULL").select(
        "user_id", F.col("click_product_id").alias("product_id"), F.lit(CLICK).alias("weight"))
    seen = clicked.unionByName(weighed("order_product_ids", ORDER)).unionByName(weighed("pay_product_ids", PAYMENT))
    return seen.groupBy("user_id", "product_id").agg(
        F.sum("weight").alias("weight"), F.bool_or(F.col("weight") == PAYMENT).alias("bought_before"))


def recommend(known: DataFrame, n: int = 10, rank: int = 8, seed: int = 7) -> DataFrame:
    """The ``n`` products that suit each user best, with ``bought_before`` for those the user has paid for.

    Alternating least squares learns a short vector for every user and product.
    Its ids are numbers from 0, so ids of any size are numbered first. Weights
    are damped by a logarithm: a robot's thousand clicks are not a thousand
    times one click. Users are scored against all products in blocks. A table
    without rows gives none.
    """
    known = materialize(known.where("user_id IS NOT NULL AND product_id IS NOT NULL"))
    if known.isEmpty():
        return known.select("user_id", "product_id", F.lit(0.0).alias("score"), F.lit(0).alias("rank"), "bought_before")
    users = row_index(known.select("user_id").distinct(), ["user_id"], "user")
    items = row_index(known.select("product_id").distinct(), ["product_id"], "item")
    ratings = known.join(users, "user_id").join(items, "product_id").select(
        F.col("user").cast("int"), F.col("item").cast("int"), F.log1p("weight").cast("float").alias("rating"))
    blocks = max(10, users.count() // USERS_PER_BLOCK)
    model = ALS(rank=rank, maxIter=10, regParam=0.3, implicitPrefs=True, alpha=1.0, seed=seed, userCol="user", itemCol="item",
                ratingCol="rating", numUserBlocks=blocks, numItemBlocks=10).fit(materialize(ratings))
    best = model.recommendForAllUsers(n).select("user", F.posexplode("recommendations").alias("place", "found"))
    named = best.select("user", F.col("found.item").alias("item"), F.col("found.rating").cast("double").alias("score"),
                        (F.col("place") + 1).alias("rank")).join(users, "user").join(items, "item")
    return named.join(known, ["user_id", "product_id"], "left").select(
        "user_id", "product_id", "score", "rank", F.coalesce("bought_before", F.lit(False)).alias("bought_before"))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for every user of the clickstream."""
    return recommend(interest(actions(spark, folder)))

"""How people move through the shop: visits, purchase funnels, streaks of active days, return in later weeks, clicks that led to payments."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import asof_join
from quarry.operators.udf import apply_aggregator, apply_sql_udaf
from quarry.plans.clickstream import action_kind, actions
from quarry.plans.parse import parse_access_lines
from quarry.session import prepare
from quarry.sources.tables import read_table

# --- visits ---------------------------------------------------------------------------------

VISIT_GAP_SECONDS = 30 * 60


def visits(requests: DataFrame, gap: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Requests of each client cut into visits wherever more than ``gap`` seconds pass without one.

    Requests are sorted and cut within each client's hour, so a crawler with
    most of the requests is spread over many tasks. What is left are at most a
    few pieces per client and hour, which are joined where no gap parts them.
    """
    at = F.struct("request_time", "line_id", "url")
    hour = Window.partitionBy("client_ip", "hour").orderBy("request_time", "line_id")
    seconds = F.unix_seconds("request_time")
    pieces = (
        requests.withColumn("hour", F.date_trunc("hour", "request_time"))
        .withColumn("cut", F.coalesce(seconds - F.lag(seconds).over(hour) > gap, F.lit(False)).cast("int"))
        .withColumn("piece", F.sum("cut").over(hour))
        .groupBy("client_ip", "hour", "piece").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("hits"))
    )
    client = Window.partitionBy("client_ip").orderBy("first")
    pause = F.unix_seconds("first.request_time") - F.unix_seconds(F.lag("last.request_time").over(client))
    numbered = pieces.withColumn("starts", F.coalesce(pause > gap, F.lit(True)).cast("int")).withColumn(
        "visit_no", F.sum("starts").over(client))
    return numbered.groupBy("client_ip", "visit_no").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("hits").alias("hits")
    ).select("client_ip", "visit_no", F.col("first.request_time").alias("started"), F.col("last.request_time").alias("ended"),
             "hits", F.col("first.url").alias("entry_url"), F.col("last.url").alias("exit_url"))


def web_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of every client address with their start, end, hits, entry and exit page."""
    prepare(spark)
    return visits(parse_access_lines(read_table(spark, folder, "access_log")).valid)


# --- funnel ---------------------------------------------------------------------------------

FUNNEL = ["search", "click", "order", "pay"]
DIGITS = "0123456789"


def follow_paths(place: pa.Array, path: pa.Array) -> str:
    """Where those at each stage get to by all paths in order of ``place``.

    A path has one digit per stage, the stage that one who is there gets to:
    ``02234`` takes those who have done step 1 to step 2 and leaves the others.
    The result is a path again, so parts of a session can be followed apart and
    then together.
    """
    steps = [step for _, step in sorted(zip(place.to_pylist(), path.to_pylist()))]
    return "".join(reduce(lambda stages, step: [step[int(stage)] for stage in stages], steps, DIGITS[:len(steps[0])]))


def furthest_steps(acts: DataFrame, steps: list[str] = FUNNEL) -> DataFrame:
    """``session_id`` and ``reached``: how many of ``steps`` (nine at most) each session took one after the other.

    Built-in expressions follow the paths of each hour of a session, and
    ``funnel_path``, an aggregate for use in SQL, then follows the hours. No task
    holds a whole long session.
    """
    spark = acts.sparkSession
    apply_sql_udaf(spark, "funnel_path", follow_paths, "string", arrow=True)
    stay = DIGITS[:len(steps) + 1]
    paths = F.create_map(*[F.lit(x) for i, step in enumerate(steps) for x in (step, stay[:i] + stay[i + 1] + stay[i + 1:])])
    taken = acts.select("session_id", "line_id", F.unix_seconds("action_time").alias("at"),
                        F.coalesce(paths[action_kind(acts)], F.lit(stay)).alias("path"))
    return spark.sql(f"""
        WITH hours AS (
          SELECT session_id, at DIV 3600 AS hour,
                 aggregate(array_sort(collect_list(struct(at, line_id, path))), '{stay}',
                           (stages, step) -> translate(stages, '{stay}', step.path)) AS path
          FROM {{taken}} GROUP BY session_id, at DIV 3600)
        SELECT session_id, CAST(left(funnel_path(hour, path), 1) AS INT) AS reached
        FROM hours GROUP BY session_id""", taken=taken)


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many sessions get from search to click to order to payment, and which share of those before."""
    reached = furthest_steps(actions(spark, folder))
    counts = reached.agg(F.array(*[F.count_if(F.col("reached") >= i) for i in range(len(FUNNEL) + 1)]).alias("n"))
    before, own = F.col("n")[F.col("step") - 1], F.col("n")[F.col("step")]
    return counts.select("n", F.posexplode(F.array(*map(F.lit, FUNNEL))).alias("step", "kind")).withColumn(
        "step", F.col("step") + 1).select("step", "kind", own.alias("sessions"), F.when(before > 0, own / before).alias("rate"))


# --- active days ----------------------------------------------------------------------------


def joined_runs(runs: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Runs of days (first and last) with those that touch or overlap made one."""
    out: list[list[int]] = []
    for first, last in sorted(map(tuple, runs)):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(last, out[-1][1])
        else:
            out.append([first, last])
    return out


def activity_streaks(acts: DataFrame) -> DataFrame:
    """Active days of each user, the first and last of them, and the most that follow one another.

    Each task turns its actions into runs of days before the shuffle; runs of
    one user that meet at their ends are then joined. A user has no more runs
    than the log has days.
    """
    def finish(buffer: dict) -> dict:
        lengths = [last - first + 1 for first, last in buffer["runs"]]
        return {"active": sum(lengths), "first": buffer["runs"][0][0], "last": buffer["runs"][-1][1], "longest": max(lengths)}

    found = apply_aggregator(
        acts.select("user_id", F.unix_date("action_date").alias("day")), ["user_id"], "day",
        zero=lambda: {"runs": []},
        update=lambda buffer, days: {"runs": joined_runs(buffer["runs"] + [[d, d] for d in days.unique().tolist()])},
        merge=lambda a, b: {"runs": joined_runs([*a["runs"], *b["runs"]])},
        finish=finish, buffer_schema="runs array<array<int>>",
        result="days struct<active:bigint,first:int,last:int,longest:bigint>")
    return found.select("user_id", F.col("days.active").alias("active_days"), F.date_from_unix_date("days.first").alias("first_day"),
                        F.date_from_unix_date("days.last").alias("last_day"), F.col("days.longest").alias("longest_streak"))


def user_activity_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty report: every user's active days and longest run of them."""
    return activity_streaks(actions(spark, folder))


# --- retention ------------------------------------------------------------------------------


def retention(acts: DataFrame) -> DataFrame:
    """Of the users who first came in a given week, how many are active in each later week.

    Weeks begin on Monday. Actions become one row per user and week before they
    meet by user, so a user has no more rows there than the log has weeks.
    """
    weeks = acts.select("user_id", F.date_trunc("week", "action_date").cast("date").alias("week")).distinct()
    joined = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = joined.groupBy("cohort_week", F.expr("CAST(datediff(week, cohort_week) DIV 7 AS INT)").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active_users"))
    everyone = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", everyone).select(
        "cohort_week", "weeks_later", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("rate"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention report by the week in which users first came."""
    return retention(actions(spark, folder))


# --- attribution ----------------------------------------------------------------------------


def attribute_payments(acts: DataFrame) -> DataFrame:
    """For each product of each payment, the buyer's latest click on it before the payment."""
    acts = acts.withColumn("kind", action_kind(acts))
    paid = acts.where("kind = 'pay'").select(
        "line_id", "user_id", "action_time", F.explode(F.array_distinct("pay_product_ids")).alias("product_id"))
    clicks = acts.where("kind = 'click'").select(
        "line_id", "user_id", "action_time", "session_id", F.col("click_product_id").alias("product_id"))
    found = asof_join(paid, clicks, ["user_id", "product_id"], ["action_time", "line_id"], F.to_date("action_time"),
                      ["line_id", "session_id", "action_time"], "click")
    waited = F.unix_seconds("action_time") - F.unix_seconds("click.action_time")
    return found.select("line_id", "product_id", "user_id", F.col("click.line_id").alias("click_line_id"),
                        F.col("click.session_id").alias("click_session_id"), waited.alias("seconds_between"))


def payment_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Last-click attribution of every paid product."""
    return attribute_payments(actions(spark, folder))

"""Message routing as table operations: fanout, direct, topic patterns, dead letters.

Messages are rows ``(msg_id, ts, exchange, routing_key, body, ttl_ms)``; a
redelivered copy has the same ``msg_id`` and counts once. Bindings are a
handful of literals, so routing is a column expression on each message (no
join and no shuffle) followed by an ``explode`` of the queues it reaches.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import utc_instant
from quarry.operators.windows import top_n_per_group
from quarry.session import new_output_dir, prepare
from quarry.sources.tables import read_table

# Queues bound to the fanout exchange.
FANOUT_QUEUES = ["q1", "q2"]
# Direct exchange: queue -> routing keys it is bound to.
DIRECT_BINDINGS = {"disk": ["error"], "console": ["info", "warning"]}
# Topic exchange: queue -> binding patterns.
TOPIC_BINDINGS = {"Q1": ["*.orange.*"], "Q2": ["*.*.rabbit", "lazy.#"]}


def messages(spark: SparkSession, folder: str, exchange: str | None = None) -> DataFrame:
    """One row per message (redelivered copies dropped), optionally of one exchange."""
    prepare(spark)
    df = read_table(spark, folder, "mq_messages")
    if exchange is not None:
        df = df.where(F.col("exchange") == exchange)
    return df.dropDuplicates(["msg_id"])


def route_to_all(msgs: DataFrame, queues: Sequence[str]) -> DataFrame:
    """Every message to every queue."""
    return msgs.withColumn("queue", F.explode(F.array(*[F.lit(q) for q in queues])))


def route_exact(msgs: DataFrame, bindings: Mapping[str, Sequence[str]], key: str = "routing_key") -> DataFrame:
    """Each message to every queue bound to its exact key; unbound keys are dropped."""
    matches = [F.when(F.col(key).isin(list(keys)), F.lit(q)) for q, keys in bindings.items()]
    return msgs.withColumn("queue", F.explode(F.filter(F.array(*matches), lambda q: q.isNotNull())))


def topic_regex(pattern: str) -> str:
    """A Java regex for a dotted topic pattern, matched against ``"." + key``.

    Words are split on ``.`` with empty words kept; ``*`` is exactly one word
    and ``#`` zero or more words.
    """
    parts = []
    for word in pattern.split("."):
        if word == "*":
            parts.append(r"\.[^.]*")
        elif word == "#":
            parts.append(r"(?:\.[^.]*)*")
        else:
            parts.append(r"\." + re.escape(word).replace("\\ ", " "))
    return "^" + "".join(parts) + r"\z"


def route_patterns(msgs: DataFrame, bindings: Mapping[str, Sequence[str]], key: str = "routing_key") -> DataFrame:
    """Each message to every queue with a matching pattern; one delivery per queue."""
    dotted = F.concat(F.lit("."), F.col(key))
    matches = []
    for queue, patterns in bindings.items():
        rx = "|".join(f"(?:{topic_regex(p)})" for p in patterns)
        matches.append(F.when(dotted.rlike(rx), F.lit(queue)))
    return msgs.withColumn("queue", F.explode(F.filter(F.array(*matches), lambda q: q.isNotNull())))


def route_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return route_to_all(messages(spark, folder, "fanout_logs"), FANOUT_QUEUES).select("msg_id", "queue")


def route_direct(spark: SparkSession, folder: str) -> DataFrame:
    return route_exact(messages(spark, folder, "direct_logs"), DIRECT_BINDINGS).select(
        "msg_id", "queue", "routing_key"
    )


def route_topic(spark: SparkSession, folder: str) -> DataFrame:
    return route_patterns(messages(spark, folder, "topic_logs"), TOPIC_BINDINGS).select(
        "msg_id", "queue", "routing_key"
    )


def dead_letter_outcome(read_at: dt.datetime) -> Column:
    """``pending``, else ``expired`` (tested first), else ``rejected``, else ``kept``.

    ``read_at`` is a naive datetime in UTC.
    """
    r = utc_instant(read_at)
    expires = F.timestamp_micros(F.unix_micros(F.col("ts")) + F.col("ttl_ms") * 1000)
    return (
        F.when(F.col("ts") > r, F.lit("pending"))
        .when(F.col("ttl_ms").isNotNull() & (expires < r), F.lit("expired"))
        .when(F.col("body") == "REJECT", F.lit("rejected"))
        .otherwise(F.lit("kept"))
    )


def split_dead_letters(spark: SparkSession, folder: str,
                       read_at: dt.datetime = dt.datetime(2026, 3, 16)) -> DataFrame:
    """Each message's outcome at read time; dead letters written apart, one folder per reason."""
    outcomes = messages(spark, folder).withColumn("outcome", dead_letter_outcome(read_at))
    out = new_output_dir(spark, "split_dead_letters")
    outcomes.where(F.col("outcome").isin("expired", "rejected")).write.mode("errorifexists") \
        .partitionBy("outcome").parquet(f"{out}/dead_letters")
    return outcomes.select("msg_id", "outcome")


def split_overflow(spark: SparkSession, folder: str, keep: int = 6) -> DataFrame:
    """The newest ``keep`` messages of each (exchange, routing key) are kept, the rest overflow.

    The newest per key are found with a per-group limit that Spark applies
    before the shuffle too, so a hot key sends at most ``keep`` rows per task;
    outcomes then come from a join on the unique message id, whose strategy
    adaptive execution picks from the kept set's measured size.
    """
    msgs = messages(spark, folder)
    newest = top_n_per_group(
        msgs.select("msg_id", "exchange", "routing_key", "ts"),
        ["exchange", "routing_key"], [F.col("ts").desc(), F.col("msg_id").desc()], keep,
    ).select("msg_id", F.lit(True).alias("_kept"))
    labelled = msgs.join(newest, "msg_id", "left").select(
        "msg_id", "exchange", "routing_key",
        F.when(F.col("_kept"), F.lit("kept")).otherwise(F.lit("overflow")).alias("outcome"),
    )
    out = new_output_dir(spark, "split_overflow")
    labelled.where(F.col("outcome") == "overflow").write.mode("errorifexists").parquet(f"{out}/overflow")
    return labelled

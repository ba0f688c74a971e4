"""URL filters: allow and block rules on hosts and paths, by a sorted sweep over intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import lower_ascii

RULE_SCHEMA = "host string, path string, verdict string"
#: URLs of one host or domain that one task judges, about.
TASK_URLS = 100_000


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, so that a domain's hosts sort together."""
    return F.array_join(F.reverse(F.split(host, r"\.", -1)), ".")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """The longest rule that fits each page's URL, and its verdict.

    A rule (``host``, ``path``, ``verdict``) fits its host and all subdomains
    when the URL's path starts with the rule's. Returns ``page_id``, ``host``,
    ``path``, ``rule`` (host and path in one text, or null) and ``verdict``
    (``default`` where no rule fits).

    Method: a host's key is its labels in reverse order, and each URL asks for
    the keys of its host and of those parents that have as many labels as some rule. Under one key a rule's path
    prefix is an interval of the sorted paths: it opens at the prefix and closes
    at the prefix followed by byte FF, which no UTF-8 text holds. Such intervals
    nest or are disjoint, so a sweep in path order needs a stack only: the
    running depth tells how many rules are open, and the newest rule opened at
    that depth is the top. Hosts with many URLs are dealt to several tasks, each
    with a copy of that host's rules.

    A null URL, or one without ``://``, has an empty host and path and no rule.
    Of rules given twice with different verdicts, ``block`` holds; rules with a
    null host or path are ignored. Repeated pages each get their row.
    """
    places = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                          url_path(F.col(url_col)).alias("path"))
    clean = (
        rules.where("host is not null and path is not null")
        .select(lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
        .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
    )
    labels = [r.n for r in clean.select(F.size(F.split("rule_host", r"\.", -1)).alias("n")).distinct().collect()]
    has = F.length("host") - F.length(F.replace("host", F.lit("."))) + 1
    parents = [F.when(has >= n, F.substring_index("host", ".", -n)) for n in labels]
    asked = places.where("host <> ''").select("host", "path").distinct().select(
        "host", "path", F.explode(F.array_compact(F.array(*parents).cast("array<string>"))).alias("parent"))
    asked = asked.select(host_key(F.col("parent")).alias("key"), "host", "path")
    # At most one row for every TASK_URLS of the input.
    busy = F.broadcast(asked.groupBy("key").agg((F.count(F.lit(1)) / TASK_URLS).cast("int").alias("more")).where("more > 0"))
    more = F.coalesce("more", F.lit(0))
    opened = clean.select(host_key(F.col("rule_host")).alias("key"), "rule_host", "rule_path", "verdict").join(
        busy, "key", "left").select(
        "key", F.explode(F.sequence(F.lit(0), more)).alias("slot"), F.encode("rule_path", "UTF-8").alias("at"),
        F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict").alias("found"))
    closed = opened.select("key", "slot", F.concat("at", F.lit(b"\xff")).alias("at"),
                           F.lit(None).cast("struct<rule:string,verdict:string>").alias("found"))
    asked = asked.join(busy, "key", "left").select(
        "key", F.pmod(F.xxhash64("path", "host"), more + 1).cast("int").alias("slot"), F.encode("path", "UTF-8").alias("at"),
        "host", "path")
    none = F.lit(None).cast("string")
    events = (
        opened.select("*", none.alias("host"), none.alias("path"), F.lit(1).alias("step"))
        .unionByName(closed.select("*", none.alias("host"), none.alias("path"), F.lit(-1).alias("step")))
        .unionByName(asked.select("*", F.lit(None).cast("struct<rule:string,verdict:string>").alias("found"),
                                  F.lit(0).alias("step")))
    )
    sweep = Window.partitionBy("key", "slot").orderBy("at", F.desc("step")).rowsBetween(
        Window.unboundedPreceding, 0)
    top = Window.partitionBy("key", "slot", "depth").orderBy("at", F.desc("step")).rowsBetween(
        Window.unboundedPreceding, 0)
    best = (
        events.withColumn("depth", F.sum("step").over(sweep))
        .withColumn("top", F.last("found", ignorenulls=True).over(top))
        .where("step = 0 and depth > 0")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("top.rule").alias("n"), F.col("top.rule").alias("rule"),
                            F.col("top.verdict").alias("verdict"))).alias("best"))
    )
    return places.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))

"""Friendship-graph jobs: common friends and connected groups.

Lines are ``owner:friend,friend,...``; the edge table is the distinct
``(owner, friend)`` pairs over all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import PAIR_BLOCK, anti_join, blocks_of, pairs_within
from quarry.operators.relational import materialize
from quarry.operators.windows import top_n_per_group
from quarry.session import checkpoint_dir, new_output_dir, prepare
from quarry.sources.tables import read_table


def edges_of(lines: DataFrame) -> DataFrame:
    """Distinct directed ``(owner, friend)`` edges; friends trimmed, empty pieces dropped."""
    has_owner = F.instr("line", ":") > 0
    owner = F.substring_index("line", ":", 1)
    rest = F.expr("substring(line, instr(line, ':') + 1)")
    friends = F.transform(F.split(rest, ",", -1), lambda x: F.trim(x, F.lit(" ")))
    return (
        lines.where(has_owner)
        .select(owner.alias("owner"), F.explode(friends).alias("friend"))
        .where(F.col("friend") != "")
        .distinct()
    )


def common_friend_triples(edges: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """``(user_a, user_b, friend)`` for every two owners listing the same friend, a < b."""
    return pairs_within(edges, "friend", "owner", ("user_a", "user_b"), block)


def run_common_friends(spark: SparkSession, source: str, output: str) -> DataFrame:
    prepare(spark)
    triples = common_friend_triples(edges_of(read_table(spark, source, "friend_lists")))
    triples.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def common_friends(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of users, the friends both of them list."""
    return run_common_friends(spark, folder, new_output_dir(spark, "common_friends"))


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label every node with the smallest node (byte order) of its connected component.

    Min-label propagation over the undirected edges, with pointer jumping
    (a node adopts its label's label) so long chains settle in a logarithmic
    number of rounds. Each round's labels are checkpointed to cut the lineage,
    together with a flag telling whether the node's label went down (its old
    label travels through the same aggregation), and rounds stop when none did.
    """
    checkpoint_dir(edges.sparkSession)
    und = edges.where(F.col(src) != F.col(dst)).select(F.col(src).alias("a"), F.col(dst).alias("b"))
    und = materialize(und.unionByName(und.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node"))).distinct()
    labels = materialize(nodes.withColumn("label", F.col("node")))
    while True:
        from_neighbours = und.join(labels, und["b"] == labels["node"]).select(
            und["a"].alias("node"), labels["label"], F.lit(None).cast("string").alias("_own")
        )
        own = labels.select("node", "label", F.col("label").alias("_own"))
        proposed = from_neighbours.unionByName(own).groupBy("node").agg(
            F.min("label").alias("label"), F.min("_own").alias("_old")
        )
        hop = labels.select(F.col("node").alias("label"), F.col("label").alias("_ll"))
        jumped = proposed.join(hop, "label", "left").select(
            "node",
            F.least(F.col("label"), F.coalesce(F.col("_ll"), F.col("label"))).alias("label"),
            "_old",
        )
        step = materialize(jumped.withColumn("_changed", F.col("label") < F.col("_old")))
        labels = step.select("node", "label")
        if step.where("_changed").limit(1).count() == 0:
            return labels


def friend_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of users, each labelled by its smallest member; owners of empty lists stand alone."""
    prepare(spark)
    lines = read_table(spark, folder, "friend_lists")
    owners = lines.where(F.instr("line", ":") > 0).select(F.substring_index("line", ":", 1).alias("owner"))
    edges = edges_of(lines).unionByName(owners.withColumn("friend", F.col("owner")))
    return connected_components(edges, "owner", "friend").select(
        F.col("node").alias("user"), F.col("label").alias("component")
    )


def suggest_friends(edges: DataFrame, n: int = 10, block: int = PAIR_BLOCK) -> DataFrame:
    """For each owner the ``n`` people that most of the owner's friends list, except those the owner lists.

    The owners who list one friend are hashed into blocks of about ``block``,
    each joined with that friend's own list apart, so someone whom millions
    list is spread over many tasks.
    """
    known = materialize(edges.where(F.col("owner") != F.col("friend")))
    blocks = blocks_of(known, "friend", block)
    fans = known.join(blocks, "friend").select(
        F.col("owner").alias("user"), F.col("friend").alias("via"), F.pmod(F.xxhash64("owner"), F.col("_nb")).cast("int").alias("_blk"))
    lists = known.withColumnRenamed("friend", "suggestion").join(blocks.withColumnRenamed("friend", "owner"), "owner").select(
        F.col("owner").alias("via"), "suggestion", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_blk"))
    counts = (fans.join(lists, ["via", "_blk"]).where(F.col("user") != F.col("suggestion"))
              .groupBy("user", "suggestion").agg(F.count(F.lit(1)).alias("mutual")))
    new = anti_join(counts, known.toDF("user", "suggestion"), ["user", "suggestion"])
    return top_n_per_group(new, ["user"], [F.desc("mutual"), F.asc("suggestion")], n)


def friend_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """People each user may know: up to ten, by how many of the user's friends list them."""
    prepare(spark)
    return suggest_friends(edges_of(read_table(spark, folder, "friend_lists"))).select(
        "user", "suggestion", "mutual", F.col("rank").cast("int"))


def influence_scores(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``user`` and ``score``: how often a walk along the edges that now and then starts anew is at each node.

    With probability ``damping`` the walk follows one of the node's edges, and
    from a node without any it goes anywhere; else it starts anew anywhere.
    Rounds end when no score changes by more than the share ``tolerance`` of
    itself. What is still missing then is a few times that share at most, as
    later changes shrink by ``damping``. ``nodes`` (one column) also names nodes
    without edges. Each round's scores are checkpointed, and joined by sorting:
    a broadcast would bring all users to the driver again in every round.
    """
    links = materialize(edges.where(F.col("owner") != F.col("friend")).distinct())
    users = nodes.toDF("user").unionByName(links.select(F.col("owner").alias("user"))).unionByName(
        links.select(F.col("friend").alias("user"))).distinct()
    out = links.groupBy(F.col("owner").alias("user")).agg(F.count(F.lit(1)).alias("out"))
    users = materialize(users.join(out.hint("merge"), "user", "left"))
    n = users.count()
    if not n:
        return users.select("user", F.lit(0.0).alias("score"))
    scores, lost = users.withColumn("score", F.lit(1 / n)), None
    while True:
        if lost is None:
            lost = scores.where("out is null").agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        passed = scores.select(F.col("user").alias("owner"), (F.col("score") / F.col("out")).alias("share"))
        gained = links.join(passed.hint("merge"), "owner").groupBy(F.col("friend").alias("user")).agg(F.sum("share").alias("gained"))
        score = (1 - damping + damping * lost) / n + damping * F.coalesce("gained", F.lit(0.0))
        scores = materialize(scores.join(gained.hint("merge"), "user", "left").select(
            "user", "out", score.alias("score"), F.abs(score / F.col("score") - 1).alias("change")))
        change, lost = scores.agg(F.max("change"), F.coalesce(F.sum(F.when(F.col("out").isNull(), F.col("score"))), F.lit(0.0))).first()
        if change <= tolerance:
            return scores.select("user", "score")


def friend_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Influence of every user in the friendship graph, owners of empty lists included."""
    prepare(spark)
    lines = read_table(spark, folder, "friend_lists")
    owners = lines.where(F.instr("line", ":") > 0).select(F.substring_index("line", ":", 1))
    return influence_scores(edges_of(lines), owners)

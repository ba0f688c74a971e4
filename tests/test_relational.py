"""Relational building blocks on small made-up rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from quarry.operators import aggregates as agg
from quarry.operators import joins, relational, sets
from quarry.operators.udf import write_partitions


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_projection_filter_and_sql(spark):
    df = relational.from_rows(spark, [(1, "a"), (2, "b"), (3, None)], "id int, s string", partitions=2)
    assert df.rdd.getNumPartitions() == 2
    out = relational.project(relational.filter_rows(df, F.col("id") >= 2), "id", doubled=F.col("id") * 2)
    assert sorted(tuple(r) for r in out.collect()) == [(2, 4), (3, 6)]
    got = relational.run_sql(spark, "SELECT count(*) AS n FROM t WHERE s IS NULL", t=df).first().n
    assert got == 1


def test_conform_and_rebalance(spark):
    df = spark.createDataFrame([("1", "2.5")], "a string, b string")
    typed = relational.conform(df.select(F.col("a").cast("int").alias("a"), F.col("b").cast("double").alias("b")),
                               spark.createDataFrame([], "a int, b double").schema)
    assert typed.dtypes == [("a", "int"), ("b", "double")]
    wide = relational.rebalance(spark.range(100), 8, ["id"])
    assert wide.rdd.getNumPartitions() == 8 and relational.rebalance(wide, 2, shuffle=False).rdd.getNumPartitions() == 2


def test_flatten_with_positions(spark):
    df = spark.createDataFrame([(1, [5, 6]), (2, []), (3, None)], "id int, xs array<int>")
    got = sorted(tuple(r) for r in relational.flatten_rows(df, "xs", position="pos").collect())
    assert got == [(1, 1, 5), (1, 2, 6)]


def test_hash_sample_is_stable_and_near_fraction(spark):
    df = spark.range(20000)
    a = {r.id for r in relational.hash_sample(df, "id", 0.1).collect()}
    b = {r.id for r in relational.hash_sample(df.repartition(7), "id", 0.1).collect()}
    assert a == b and 1700 < len(a) < 2300


def test_keyed_sums_values_counts_distinct(spark):
    rows = [("a", 1, 10), ("a", 2, 20), ("b", 3, 30), ("b", 3, 30)]
    df = spark.createDataFrame(rows, "k string, x long, y long")
    sums = {r.k: (r.sx, r.sy) for r in agg.reduce_by_key(df, ["k"], {"sx": "x", "sy": "y"}).collect()}
    assert sums == {"a": (3, 30), "b": (6, 60)}
    parity = {r.odd: r.values for r in agg.group_values(df, (F.col("x") % 2 == 1).alias("odd"), "x").collect()}
    assert parity == {True: [1, 3, 3], False: [2]}
    assert {r.k: r["count"] for r in agg.count_by(df, ["k"]).collect()} == {"a": 2, "b": 2}
    assert agg.distinct_rows(df).count() == 3 and agg.distinct_rows(df, ["k"]).count() == 2
    t = agg.totals(df, {"n": F.count(F.lit(1)), "s": F.sum("x")}).first()
    assert (t.n, t.s) == (4, 9)


def test_observed_totals_come_from_the_writing_pass(spark):
    df = spark.range(10)
    observed, obs = agg.observe_totals(df, "t", {"n": F.count(F.lit(1)), "s": F.sum("id")})
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get == {"n": 10, "s": 45}


def test_equi_joins_multiply_duplicate_keys(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, l int")
    right = spark.createDataFrame([("a", 4), ("a", 5), ("c", 6)], "k string, r int")
    assert joins.inner_join(left, right, "k").count() == 4
    assert joins.left_join(left, right, "k").count() == 5
    assert joins.right_join(left, right, "k").count() == 5


def test_enrichment_never_multiplies_facts(spark):
    facts = spark.createDataFrame([(1, "p1"), (2, "p1"), (3, "p9")], "id int, pid string")
    dim = spark.createDataFrame([("p1", "old", 1), ("p1", "new", 2)], "pid string, name string, v int")
    for out in (joins.enrich_shuffle(facts, dim, ["pid"], [F.col("v").desc()]),
                joins.enrich_broadcast(facts, dim, ["pid"], [F.col("v").desc()], defaults={"name": "none"})):
        got = sorted((r.id, r.name) for r in out.collect())
        assert got in ([(1, "new"), (2, "new"), (3, None)], [(1, "new"), (2, "new"), (3, "none")])
    assert "SortMergeJoin" in plan_of(joins.enrich_shuffle(facts, dim, ["pid"], [F.col("v").desc()]))


def test_join_written_in_where_plans_as_equi_join(spark):
    a = spark.createDataFrame([(i, i % 3, i * 10) for i in range(10)], "id int, cid int, value int")
    b = spark.createDataFrame([(i, f"n{i}") for i in range(9)], "cid2 int, name string")
    out = joins.join_filter_sum(a, b, (F.col("cid") == F.col("cid2")) & (F.col("id") > 2), F.col("value"))
    assert out.first().total == sum(i * 10 for i in range(3, 10))
    plan = plan_of(out)
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_set_operations_and_ordering(spark):
    a = spark.createDataFrame([(x,) for x in [1, 2, 3, 4]], "x int")
    b = spark.createDataFrame([(x,) for x in [3, 4, 5, 6]], "x int")
    assert sets.union_all(a, b).count() == 8
    assert sorted(r.x for r in sets.intersect(a, b).collect()) == [3, 4]
    assert [r.x for r in sets.sort_by(b, F.col("x").desc()).collect()] == [6, 5, 4, 3]
    assert [r.x for r in sets.top_k(sets.union_all(a, b), [F.col("x").desc()], 3).collect()] == [6, 5, 4]
    assert [r.x for r in sets.first_rows(a, 2, [F.col("x")]).collect()] == [1, 2]
    people = spark.createDataFrame([(30, 99), (29, 9999), (28, 98), (28, 99)], "age int, score int")
    ordered = sets.sort_by(people, F.col("score").desc(), F.col("age").asc()).collect()
    assert [(r.age, r.score) for r in ordered] == [(29, 9999), (28, 99), (30, 99), (28, 98)]


def test_sort_within_buckets_writes_sorted_bucket_files(spark):
    df = spark.createDataFrame([(i % 3, 100 - i) for i in range(60)], "bucket int, v int")
    out = tempfile.mkdtemp(prefix="quarry-buckets-")
    sets.sort_within_buckets(df, "bucket", ["v"]).write.mode("overwrite").partitionBy("bucket").parquet(out)
    for b in range(3):
        folder = os.path.join(out, f"bucket={b}")
        files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
        values = [r.v for f in files for r in spark.read.parquet(os.path.join(folder, f)).collect()]
        assert values == sorted(values) and len(values) == 20


def test_partition_writers_open_once_per_partition(spark):
    out = tempfile.mkdtemp(prefix="quarry-writers-")

    class Writer:
        def __init__(self, pid):
            self.fh = open(os.path.join(out, f"part-{pid}.txt"), "w")

        def write(self, batch):
            self.fh.writelines(f"{i}\n" for i in batch["id"].to_pylist())

        def close(self):
            self.fh.close()

    assert write_partitions(spark.range(50).repartition(5), Writer) == 50
    written = sorted(int(x) for f in os.listdir(out) for x in open(os.path.join(out, f)).read().split())
    assert written == list(range(50)) and len(os.listdir(out)) == 5

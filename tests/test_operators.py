"""Operators on small made-up rows, checked against brute-force Python.

All rows here are invented for the tests, with odd cases (NULLs, empty text,
repeated keys, ties) mixed in.
"""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from quarry.functions.text import code_points, fields, pieces, tokens
from quarry.operators import cells as cellops
from quarry.operators.aggregates import geometric_mean, integer_mean, two_level_aggregate
from quarry.operators.joins import bounded_broadcast, cogroup, range_join, range_lookup
from quarry.operators.relational import row_index, slice_rows
from quarry.operators.sets import subtract_rows, zip_rows
from quarry.operators.windows import adjacent_pairs, running_total, top_n_per_group
from quarry.plans.friends import common_friend_triples, connected_components
from quarry.plans.messages import TOPIC_BINDINGS, dead_letter_outcome, route_patterns


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# --- splitting ---------------------------------------------------------------------------


def test_fields_drop_only_trailing_empty_pieces(spark):
    rows = [(" a  b ",), ("",), ("   ",), ("a",), ("a b\tc ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(fields("s", " ")).collect()]
    assert got == [["", "a", "", "b"], [], [], ["a"], ["a", "b\tc"]]


def test_tab_fields_and_pieces(spark):
    df = spark.createDataFrame([("1\t2\t\t3\t\t",), ("\t\t",)], "s string")
    assert [r[0] for r in df.select(fields("s", "\t")).collect()] == [["1", "2", "", "3"], []]
    assert [r[0] for r in df.select(pieces("s", "\t")).collect()] == [["1", "2", "", "3", "", ""], ["", "", ""]]


def test_tokens_keep_case_and_punctuation(spark):
    df = spark.createDataFrame([("Ren ren ren, c++  x",)], "s string")
    assert df.select(tokens("s")).first()[0] == ["Ren", "ren", "ren,", "c++", "", "x"]


def test_code_points_keep_supplementary_characters(spark):
    df = spark.createDataFrame([("a\U0001F600 \té",)], "s string")
    assert df.select(code_points("s")).first()[0] == ["a", "\U0001F600", " ", "\t", "é"]


# --- joins -------------------------------------------------------------------------------


def _disjoint_ranges(rnd, n):
    cuts = sorted(rnd.sample(range(1, 2**32 - 1), 2 * n))
    return [(cuts[2 * i], cuts[2 * i + 1], f"r{i}") for i in range(n)]


def test_range_join_and_lookup_match_brute_force(spark):
    rnd = random.Random(7)
    ranges = _disjoint_ranges(rnd, 40)
    points = [rnd.randrange(0, 2**32) for _ in range(300)]
    points += [lo for lo, _, _ in ranges[:5]] + [hi for _, hi, _ in ranges[:5]] + [None]
    pdf = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "id int, v bigint")
    rdf = spark.createDataFrame(ranges, "lo bigint, hi bigint, label string")

    joined = range_join(pdf, rdf, "v", "lo", "hi")
    want = sorted((i, lab) for i, p in enumerate(points) if p is not None
                  for lo, hi, lab in ranges if lo <= p <= hi)
    assert sorted((r.id, r.label) for r in joined.collect()) == want
    assert "NestedLoop" not in plan_of(joined) and "Cartesian" not in plan_of(joined)

    looked = range_lookup(pdf, rdf, "v", "lo", "hi", "label", "unknown")
    labels = {i: next((lab for lo, hi, lab in ranges if p is not None and lo <= p <= hi), "unknown")
              for i, p in enumerate(points)}
    assert {r.id: r.label for r in looked.collect()} == labels
    assert "NestedLoop" not in plan_of(looked)


def test_bounded_broadcast_respects_limit(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan_of(big.join(bounded_broadcast(small, 100), "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(small.join(bounded_broadcast(big, 100), "k"))
        assert "BroadcastHashJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_cogroup_keeps_empty_sides(spark):
    a = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    b = spark.createDataFrame([("a", 1), ("c", 2), ("c", 3)], "k string, v int")
    got = {r.k: (r.left, r.right) for r in cogroup([a, b], "k", ["v", "v"], ["left", "right"]).collect()}
    assert got == {"a": ([1], [1]), "b": ([2], []), "c": ([3], [2, 3])}


def test_subtract_keeps_copies_of_unmatched_rows(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (3,), (3,), (None,)], "x int")
    b = spark.createDataFrame([(3,), (None,)], "x int")
    assert sorted(r.x for r in subtract_rows(a, b).collect()) == [1, 1, 2]


def test_zip_rows_pairs_by_position_and_refuses_unequal_lengths(spark):
    a = spark.createDataFrame([(x,) for x in [1, 2, 3, 4]], "a int").repartition(3)
    b = spark.createDataFrame([(x,) for x in [3, 4, 5, 6]], "b int").repartition(2)
    got = sorted((r.position, r.a, r.b) for r in zip_rows(a, b, ["a"], ["b"]).collect())
    assert got == [(1, 1, 3), (2, 2, 4), (3, 3, 5), (4, 4, 6)]
    c = spark.createDataFrame([(1,)], "b int")
    assert zip_rows(a, c, ["a"], ["b"]).count() == 0


# --- numbering, windows and aggregates ---------------------------------------------------


def test_row_index_and_slices_are_contiguous(spark):
    n = 1003
    df = spark.range(n).select((F.col("id") * 7 % n).alias("k")).repartition(9)
    idx = {r.k: r.i for r in row_index(df, ["k"], "i").collect()}
    assert idx == {k: k for k in range(n)}
    for parts in (1, 3, 7):
        got = {r.k: r.slice for r in slice_rows(df, ["k"], parts).collect()}
        assert got == {p: ((p + 1) * parts - 1) // n for p in range(n)}


def test_slice_of_five_rows_into_three():
    assert [((p + 1) * 3 - 1) // 5 for p in range(5)] == [0, 1, 1, 2, 2]


def test_adjacent_pairs_match_python_lead(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["s1", "s2", "s3", "hot", "hot", "hot"]), rnd.randrange(5), rnd.randrange(1, 9))
            for i in range(400)]
    df = spark.createDataFrame(rows, "id long, key string, t int, page int").repartition(5)
    got = Counter((r.key, r.a, r.b) for r in adjacent_pairs(df, "key", ["t", "id"], "page", ("a", "b")).collect())
    want = Counter()
    by_key = defaultdict(list)
    for i, k, t, p in rows:
        by_key[k].append((t, i, p))
    for k, items in by_key.items():
        items.sort()
        for x, y in zip(items, items[1:]):
            want[(k, x[2], y[2])] += 1
    assert got == want


@pytest.mark.parametrize("block", [None, 7])
@pytest.mark.parametrize("reverse", [False, True])
def test_running_total(spark, block, reverse):
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["a", "b", "hot", "hot"]), rnd.randrange(100)) for i in range(200)]
    df = spark.createDataFrame(rows, "i long, k string, v long")
    got = {r.i: r.running_total for r in
           running_total(df, ["k"], "i", "v", seed=10, block_size=block, reverse=reverse).collect()}
    want = {}
    for k in {r[1] for r in rows}:
        items = sorted((r for r in rows if r[1] == k), reverse=reverse)
        acc = 10
        for i, _, v in items:
            acc += v
            want[i] = acc
    assert got == want


def test_top_n_per_group_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("p", 1, 5), ("p", 2, 5), ("p", 3, 9), ("p", 4, 1), ("q", 1, 1)],
                               "g string, ad int, c int")
    got = [(r.g, r.ad, r["rank"]) for r in
           top_n_per_group(df, ["g"], [F.col("c").desc(), F.col("ad").asc()], 3).orderBy("g", "rank").collect()]
    assert got == [("p", 3, 1), ("p", 1, 2), ("p", 2, 3), ("q", 1, 1)]


def test_two_level_aggregate(spark):
    rows = [("a", 0, 1), ("a", 0, 2), ("c", 0, 3), ("b", 1, 4), ("c", 1, 5), ("c", 1, 6)]
    df = spark.createDataFrame(rows, "k string, slice int, v long")
    got = {r.k: r.value for r in two_level_aggregate(df, ["k"], "slice", "v").collect()}
    assert got == {"a": 2, "b": 4, "c": 9}


def test_integer_mean_truncates_and_skips_nulls(spark):
    rows = [("a", 88), ("a", 91), ("a", 95), ("b", 95), ("b", 93), ("b", 98), ("n", None), ("m", -7), ("m", 0)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = {r.k: r.mean for r in integer_mean(df, ["k"], "v").collect()}
    assert got == {"a": 91, "b": 95, "n": None, "m": -3}


def test_geometric_mean(spark):
    df = spark.createDataFrame([("x", float(v)) for v in range(1, 10)] + [("z", 0.0), ("z", 4.0), ("n", -1.0),
                                                                          ("n", 0.0)], "k string, v double")
    got = {r.k: r.g for r in df.groupBy("k").agg(geometric_mean(F.col("v")).alias("g")).collect()}
    assert math.isclose(got["x"], 4.147166, rel_tol=1e-6)
    assert got["z"] == 0.0 and got["n"] is None


# --- graph ---------------------------------------------------------------------------------


def test_common_friend_blocks_match_brute_force(spark):
    rnd = random.Random(11)
    edges = {(f"u{rnd.randrange(30)}", f"u{rnd.randrange(30)}") for _ in range(200)}
    edges |= {(f"u{i}", "hub") for i in range(40)}
    df = spark.createDataFrame(sorted(edges), "owner string, friend string")
    got = sorted(tuple(r) for r in common_friend_triples(df, block=4).collect())
    owners = defaultdict(set)
    for o, f in edges:
        owners[f].add(o)
    want = sorted((a, b, f) for f, os_ in owners.items() for a in os_ for b in os_ if a < b)
    assert got == want


def test_connected_components_match_union_find(spark):
    rnd = random.Random(2)
    edges = [(f"n{rnd.randrange(60)}", f"n{rnd.randrange(60)}") for _ in range(45)]
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)] + [("solo", "solo")]
    df = spark.createDataFrame(edges, "a string, b string")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: find(n) for n in parent}
    got = {r.node: r.label for r in connected_components(df, "a", "b").collect()}
    assert got == want


# --- cells ---------------------------------------------------------------------------------


def _simulate_cells(log):
    puts = {}
    for row, fam, q, v, val, op in log:
        if op == "put":
            key = (row, fam, q, v)
            if key not in puts or (val is not None and (puts[key] is None or val > puts[key])):
                puts[key] = val
    removed = set()
    for row, fam, q, v, val, op in log:
        if op == "delete_row":
            removed |= {k for k in puts if k[0] == row and k[3] <= v}
        elif op == "delete_cell":
            older = [k[3] for k in puts if k[:3] == (row, fam, q) and k[3] <= v]
            if older:
                removed.add((row, fam, q, max(older)))
    return {k: val for k, val in puts.items() if k not in removed}


def test_cell_mutations_match_simulation(spark):
    rnd = random.Random(9)
    log = []
    for _ in range(400):
        row = rnd.choice(["1", "10", "100", "11", "42", "42", "42"])
        fam, q = rnd.choice([("info", "name"), ("info", "os"), ("stats", "n")])
        v = rnd.randrange(0, 60) * 1000
        op = rnd.choices(["put", "delete_cell", "delete_row"], [8, 2, 1])[0]
        if op == "delete_row":
            log.append((row, None, None, v, None, op))
        elif op == "delete_cell":
            log.append((row, fam, q, v, None, op))
        else:
            log.append((row, fam, q, v, rnd.choice(["x", "y", "", None]), op))
    df = spark.createDataFrame(log, "row_key string, family string, qualifier string, version long, "
                                    "value string, op string")
    for block in (5000, 1000, cellops.VERSION_BLOCK):
        alive = cellops.surviving_puts(df, block)
        got = {(r.row_key, r.family, r.qualifier, r.version): r.value for r in alive.collect()}
        assert got == _simulate_cells(log), block
    latest = {(r.row_key, r.family, r.qualifier): (r.version, r.value)
              for r in cellops.latest_cells(alive).collect()}
    want = {}
    for (row, fam, q, v), val in got.items():
        if (row, fam, q) not in want or v > want[(row, fam, q)][0]:
            want[(row, fam, q)] = (v, val)
    assert latest == want
    scanned = {r.row_key for r in cellops.scan_cells(alive, "10", "11").collect()}
    assert scanned <= {"10", "100"} and "11" not in scanned


def test_deletes_and_puts_without_a_version(spark):
    # Made-up mutations; a version is missing in all but the last two puts.
    log = [("a", "f", "q", None, "kept", "put"), ("b", "f", "q", None, "gone", "put"), ("b", None, None, 5, None, "delete_row"),
           ("c", "f", "q", None, "kept", "put"), ("c", None, None, None, None, "delete_row"), ("d", "f", "q", None, "kept", "put"),
           ("d", "f", "q", 2, "gone", "put"), ("d", "f", "q", 3, None, "delete_cell"), ("e", "f", "q", 2, "kept", "put"), ("e", "f", "q", None, None, "delete_cell")]
    df = spark.createDataFrame(log, "row_key string, family string, qualifier string, version long, value string, op string")
    assert sorted((r.row_key, r.value) for r in cellops.surviving_puts(df).collect()) == [(row, "kept") for row in "acde"]


# --- devices and orders ---------------------------------------------------------------------


def test_device_values_are_whole_objects_of_strings(spark):
    from quarry.plans.devices import device_attributes
    from quarry.plans.parse import parse_device_values

    # Values made up for the test.
    values = ['{"a":"b","n":5,"t":true,"o":{"x":"y"},"z":null,"os":"5"}', '{"a":"b"} junk', '{"a":"b"},{"c":"d"}', "[1]", "", None]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "part_no int, log_offset long, msg_value string")
    assert [(r.log_offset, r.attrs) for r in device_attributes(df).collect()] == [(0, {"a": "b", "os": "5"})]
    parsed = parse_device_values(df)
    assert [r.log_offset for r in parsed.valid.collect()] == [0] and parsed.invalid.count() == 5


def test_halves_compare_whole_dates(spark, tmp_path):
    from quarry.plans.orders import products_in_both_halves

    files = {"000001": ("20260320", "20260402"), "000002": ("20260303", "20260402"), "000003": ("20260210", "20260320")}
    rows = [(i, f"orders/{day}-{i}.csv", f"{i},1,{product},2.50,1")
            for i, (product, day) in enumerate((p, d) for p, days in files.items() for d in days)]
    spark.createDataFrame(rows, "line_id long, file_name string, line string").write.parquet(str(tmp_path / "order_lines.parquet"))
    assert [r.product_id for r in products_in_both_halves(spark, str(tmp_path)).collect()] == ["000002"]


# --- messages ------------------------------------------------------------------------------


def test_topic_routing(spark):
    keys = {
        "": set(), "lazy": {"Q2"}, "lazy.": {"Q2"}, "lazy.1.2.3.4": {"Q2"}, "lazyx.1": set(), "LAZY.1": set(),
        "1.orange.2": {"Q1"}, ".orange.": {"Q1"}, "orange.1.2": set(), "1.orange": set(), "1.orange.2.3": set(),
        "1.2.rabbit": {"Q2"}, "..rabbit": {"Q2"}, "1.rabbit": set(), "1.2.3.rabbit": set(), "1.2.rabbits": set(),
        "1.orange.rabbit": {"Q1", "Q2"},
    }
    df = spark.createDataFrame([(k, k) for k in keys], "msg_id string, routing_key string")
    got = defaultdict(set)
    for r in route_patterns(df, TOPIC_BINDINGS).collect():
        got[r.msg_id].add(r.queue)
    assert {k: got.get(k, set()) for k in keys} == keys
    assert route_patterns(df, TOPIC_BINDINGS).count() == sum(len(v) for v in keys.values())


def test_dead_letters_test_expiry_before_rejection(spark):
    import datetime as dt

    read_at = dt.datetime(2026, 3, 16)
    rows = [("a", dt.datetime(2026, 3, 15), 1000, "REJECT"), ("b", dt.datetime(2026, 3, 15), None, "REJECT"),
            ("c", dt.datetime(2026, 3, 17), 1, "REJECT"), ("d", dt.datetime(2026, 3, 15, 23, 59, 59), 5000, None)]
    df = spark.createDataFrame(rows, "msg_id string, ts timestamp, ttl_ms long, body string")
    got = {r.msg_id: r.o for r in df.select("msg_id", dead_letter_outcome(read_at).alias("o")).collect()}
    assert got == {"a": "expired", "b": "rejected", "c": "pending", "d": "kept"}


def test_device_json_validity(spark):
    from quarry.plans.devices import device_attributes
    from quarry.plans.parse import parse_device_values

    values = ['{"action":"open","os":"ios","mail":null}', '{"active":"x","Core":"2"}', '{"action":"cut',
              '[1,2]', '"text"', '', '{}']
    df = spark.createDataFrame([(0, i, "k", v) for i, v in enumerate(values)],
                               "part_no int, log_offset long, msg_key string, msg_value string")
    parsed = parse_device_values(df)
    assert sorted(r.log_offset for r in parsed.valid.collect()) == [0, 1, 6]
    assert {r.log_offset: r.action for r in parsed.valid.collect()} == {0: "open", 1: "x", 6: None}
    attrs = {r.log_offset: (r.attrs, r.os, r.n_attrs) for r in device_attributes(df).collect()}
    for i in (0, 1, 6):
        expect = {k: v for k, v in json.loads(values[i]).items() if isinstance(v, str)}
        assert attrs[i] == (expect, expect.get("os", "unknown"), len(expect))


# --- user code, collections and generic parsing ---------------------------------------------


def test_aggregator_merges_partial_buffers(spark):
    from quarry.operators.udf import apply_aggregator

    rows = [("a", 88), ("a", 91), ("a", 95), ("b", 95), ("b", 93), ("b", 98)] + [("hot", i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(6)
    got = apply_aggregator(
        df, ["k"], "v",
        zero=lambda: {"total": 0, "n": 0},
        update=lambda b, s: {"total": b["total"] + int(s.sum()), "n": b["n"] + len(s)},
        merge=lambda a, b: {"total": a["total"] + int(b["total"]), "n": a["n"] + int(b["n"])},
        finish=lambda b: b["total"] // b["n"] if b["n"] else None,
        buffer_schema="total long, n long", result="mean long",
    )
    assert {r.k: r.mean for r in got.collect()} == {"a": 91, "b": 95, "hot": 249}


def test_sql_udaf_and_scalar_udf(spark):
    import numpy as np

    from quarry.operators.udf import apply_sql_udaf, apply_udf

    apply_sql_udaf(spark, "geo_mean_udaf", lambda s: float(np.exp(np.log(s).mean())), "double")
    apply_udf(spark, "twice", lambda s: s * 2, "long")
    spark.createDataFrame([(float(v),) for v in range(1, 10)], "v double").createOrReplaceTempView("nine")
    g = spark.sql("SELECT geo_mean_udaf(v) AS g FROM nine").first().g
    t = spark.sql("SELECT sum(twice(CAST(v AS BIGINT))) AS t FROM nine").first().t
    assert math.isclose(g, 4.147166, rel_tol=1e-6) and t == 90


def test_map_partitions_sees_partition_index(spark):
    import pandas as pd

    from quarry.operators.udf import map_partitions

    def tag(pid, batches):
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "pid": pid})

    got = map_partitions(spark.range(40).repartition(4), tag, "id long, pid int").collect()
    assert sorted(r.id for r in got) == list(range(40)) and {r.pid for r in got} <= {0, 1, 2, 3}


def test_mixed_values_flatten_to_lists(spark):
    from quarry.functions.collections import as_list

    df = spark.createDataFrame([("[1,2,3]",), ("4",), (" [5]",), (None,)], "v string")
    got = [r[0] for r in df.select(as_list(F.col("v"), "int")).collect()]
    assert got == [[1, 2, 3], [4], [5], None]


def test_array_and_map_features(spark):
    from quarry.functions.collections import array_features, map_features

    df = spark.createDataFrame([([1, 2, 3, 4], {"os": "ios", "mail": "m"})], "a array<bigint>, m map<string,string>")
    feats = array_features(F.col("a"), factor=2, threshold=2)
    r = df.select(*[c.alias(k) for k, c in feats.items()]).first()
    assert r.scaled == [2, 4, 6, 8] and r.above == [3, 4] and r.total == 10
    assert r.left_diff == -10 and r.right_diff == -2
    assert [tuple(x) for x in r.neighbours] == [(1, 2), (2, 3), (3, 4)]
    mf = map_features(F.col("m"), put={"os": "android", "new": "1"}, drop=["mail"], defaults={"core": "0"})
    r = df.select(*[c.alias(k) for k, c in mf.items()]).first()
    assert r.get_core == "0" and r.updated == {"os": "android", "new": "1"} and r.keys == ["new", "os"]


def test_parse_delimited_by_position(spark):
    from quarry.plans.parse import parse_delimited

    rows = [(1, "a|1|x|7"), (2, "b|2|7"), (3, "c|x|y|8"), (4, "")]
    df = spark.createDataFrame(rows, "id long, line string")
    parsed = parse_delimited(df, "line", "|", {"name": (0, "string"), "n": (1, "int"), "last": (-1, "bigint")},
                             keep=["id"])
    assert sorted(tuple(r) for r in parsed.valid.collect()) == [(1, "a", 1, 7), (2, "b", 2, 7)]
    assert sorted(r.id for r in parsed.invalid.collect()) == [3, 4]


def test_overlapping_ranges_are_refused(spark):
    from quarry.operators.joins import check_disjoint

    ok = spark.createDataFrame([(1, 5), (6, 9)], "lo long, hi long")
    check_disjoint(ok, "lo", "hi")
    bad = spark.createDataFrame([(1, 5), (5, 9)], "lo long, hi long")
    with pytest.raises(ValueError):
        check_disjoint(bad, "lo", "hi")


def test_utc_instants_ignore_the_session_zone(spark):
    import datetime as dt

    from quarry.functions.text import ensure_suffix, utc_instant

    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = spark.range(1).select(F.unix_seconds(utc_instant(dt.datetime(2026, 3, 16))).alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc).timestamp())
    df = spark.createDataFrame([("a.txt",), ("b",)], "s string")
    assert [r[0] for r in df.select(ensure_suffix(F.col("s"), ".txt")).collect()] == ["a.txt", "b.txt"]


def test_row_index_is_exact_across_many_range_partitions(spark):
    rnd = random.Random(13)
    keys = rnd.sample(range(10**9), 20000)
    df = spark.createDataFrame([(k, f"p{k}") for k in keys], "k long, payload string").repartition(16)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        idx = row_index(df, ["k"], "i")
        first = {r.k: r.i for r in idx.collect()}
        second = {r.k: r.i for r in idx.select("k", "i").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {k: i for i, k in enumerate(sorted(keys))}
    assert first == want and second == want


def test_every_bigint_is_an_integer():
    import re

    from quarry.functions.text import COUNT_PATTERN, LONG_PATTERN

    most = 2**63 - 1
    for n in (0, 7, 10**18, 9 * 10**18, most - 1, most, most + 1, most + 10**6, 10**19):
        assert bool(re.fullmatch(COUNT_PATTERN, str(n))) == (n <= most)
        assert bool(re.fullmatch(LONG_PATTERN, str(-n - 1))) == (n <= most)
    assert re.fullmatch(LONG_PATTERN, "000" + str(most)) and not re.fullmatch(LONG_PATTERN, "")


def test_owner_of_an_empty_list_is_a_group(spark, tmp_path):
    from quarry.plans.friends import friend_components

    # made-up friend lists
    spark.createDataFrame([("a:b",), ("c:",)], "line string").write.parquet(f"{tmp_path}/friend_lists.parquet")
    assert {tuple(r) for r in friend_components(spark, str(tmp_path)).collect()} == {("a", "a"), ("b", "a"), ("c", "c")}


def test_mutations_with_nulls_are_logged_once(spark, tmp_path):
    from quarry.plans.cells import upsert_mutations

    log = spark.createDataFrame([("r1", None, 1), ("r2", "x", None)], "row_key string, value string, version long")
    for _ in range(2):
        assert upsert_mutations(spark, str(tmp_path), log).count() == 2

"""Visits, funnels, streaks, attribution, graph scores and sales on small made-up rows against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.operators.joins import asof_join, next_join
from quarry.plans import access, clickstream, journeys, parse, sales
from quarry.plans.friends import influence_scores, suggest_friends
from quarry.sources.documents import DocumentWriter, stored_documents

START = dt.datetime(2026, 3, 1, 23, 0)


def test_empty_pieces_at_the_end_of_a_line_do_not_count(spark):
    """The action and click lines are made up for the test."""
    action = "2026-03-02_7_s1_3_2026-03-02 10:00:00_null_5_9_null_null_null_null_1"
    rows = [(i, "f", action + end) for i, end in enumerate(["", "_", "___", "_x", " "])]
    parsed = parse.parse_action_lines(spark.createDataFrame(rows, "line_id long, file_name string, line string"))
    assert sorted(r.line_id for r in parsed.valid.collect()) == [0, 1, 2]
    assert {r.city_id for r in parsed.valid.collect()} == {1}
    assert sorted(r.line_id for r in parsed.invalid.collect()) == [3, 4]
    rows = [(i, "1 2 3 4 5" + end) for i, end in enumerate(["", " ", "  ", " x", "  6"])]
    parsed = parse.parse_ad_lines(spark.createDataFrame(rows, "line_id long, line string"))
    assert sorted(r.line_id for r in parsed.valid.collect()) == [0, 1, 2]


def test_visits_end_after_more_than_half_an_hour(spark):
    rnd = random.Random(3)
    rows, clock = [], defaultdict(int)
    for i in range(600):
        client = rnd.choice(["1.1.1.1", "1.1.1.1", "-", "x"])
        clock[client] += rnd.choice([0, 1, 60, 1799, 1800, 1801, 5000])
        rows.append((i, client, START + dt.timedelta(seconds=clock[client]), f"u{i}"))
    want = []
    for client in clock:
        held = []
        for line, _, at, url in [r for r in rows if r[1] == client] + [(None, None, dt.datetime.max, None)]:
            if held and (at - held[-1][0]).total_seconds() > 1800:
                number = 1 + sum(w[0] == client for w in want)
                want.append((client, number, held[0][0], held[-1][0], len(held), held[0][1], held[-1][1]))
                held = []
            held.append((at, url))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "line_id long, client_ip string, request_time timestamp_ntz, url string")
    got = journeys.visits(df.withColumn("request_time", F.col("request_time").cast("timestamp")))
    got = got.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("started", "ended")}).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def actions_of(spark, rows):
    """Actions from ``(line_id, session, seconds, kind, product)``."""
    df = spark.createDataFrame(rows, "line_id long, session_id string, s long, kind string, product long")
    one = lambda kind, value: F.when(F.col("kind") == kind, value)
    return df.select(
        "line_id", "session_id", F.lit(1).cast("long").alias("user_id"), F.timestamp_seconds(F.col("s") + 1772400000).alias("action_time"),
        one("search", F.lit("a")).alias("search_keyword"), one("click", F.lit(1)).alias("click_category_id"),
        one("click", F.col("product")).alias("click_product_id"), one("order", F.array(F.lit(1))).alias("order_category_ids"),
        one("pay", F.array(F.lit(1))).alias("pay_category_ids"),
        one("pay", F.array("product", "product", F.lit(3).cast("long"))).alias("pay_product_ids"))


def made_up_actions(n):
    rnd = random.Random(9)
    return [(i, f"s{rnd.randrange(40)}", rnd.randrange(20_000), rnd.choice([*journeys.FUNNEL, "other"]), rnd.randrange(4))
            for i in range(n)]


def test_furthest_steps_of_sessions(spark):
    rows = made_up_actions(160)
    want = dict.fromkeys((r[1] for r in rows), 0)
    for _, session, _, kind, _ in sorted(rows, key=lambda r: (r[2], r[0])):
        if want[session] < 4 and kind == journeys.FUNNEL[want[session]]:
            want[session] += 1
    got = journeys.furthest_steps(actions_of(spark, rows)).collect()
    assert {r.session_id: r.reached for r in got} == want and len(set(want.values())) > 2


def test_latest_earlier_click_of_each_payment(spark):
    rows = made_up_actions(300)
    want = set()
    for line, _, at, kind, product in rows:
        for item in {product, 3} if kind == "pay" else ():
            before = [(r[2], r[0], r[1]) for r in rows if r[3] == "click" and r[4] == item and (r[2], r[0]) < (at, line)]
            clicked = max(before, default=None)
            want.add((line, item, 1, *((clicked[1], clicked[2], at - clicked[0]) if clicked else (None, None, None))))
    got = journeys.attribute_payments(actions_of(spark, rows)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_asof_join_keeps_rows_without_key_or_match(spark):
    left = spark.createDataFrame([(None, 5, "n"), ("a", 1, "x"), ("a", 30, "y"), ("b", 9, "z")], "k string, t int, v string")
    right = spark.createDataFrame([(None, 1, 10), ("a", 1, 11), ("a", 2, 12), ("a", 3, None)], "k string, t int, w int")
    got = asof_join(left, right, ["k"], ["t"], F.floor(F.col("t") / 10), ["t", "w"]).collect()
    assert {(r.v, tuple(r.match) if r.match else None) for r in got} == {("n", None), ("x", None), ("y", (3, None)), ("z", None)}


def test_next_row_after_a_wait(spark):
    last = 2**63 - 1
    df = spark.createDataFrame([("a", 0), ("a", 10), ("a", 19), ("a", last), ("b", -last - 1), ("b", 5), (None, 1)], "k string, t long")
    for wait, want in ((0, {0: 0, 10: 10, 19: 19, last: last, -last - 1: -last - 1, 5: 5, 1: None}),
                       (10, {0: 10, 10: last, 19: last, last: None, -last - 1: 5, 5: None, 1: None})):
        got = next_join(df, df, ["k"], "t", wait, 7, ["t"]).collect()
        assert {r.t: r.next and r.next.t for r in got} == want


def test_streaks_join_across_tasks_months_and_years(spark):
    rnd = random.Random(1)
    days = {u: {dt.date(2025, 12, 1) + dt.timedelta(days=rnd.randrange(120)) for _ in range(u * 12)} for u in range(1, 9)}
    rows = [(u, d) for u, own in days.items() for d in own for _ in range(2)]
    got = journeys.activity_streaks(spark.createDataFrame(rows, "user_id long, action_date date").repartition(7)).collect()
    want = set()
    for user, own in days.items():
        longest = max(next(n for n in range(1, 200) if d + dt.timedelta(days=n) not in own) for d in own)
        want.add((user, len(own), min(own), max(own), longest))
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def graph():
    rnd = random.Random(2)
    edges = {(f"u{rnd.randrange(40)}", f"u{rnd.randrange(60)}") for _ in range(250)} | {(f"u{i}", "hub") for i in range(50)}
    return sorted(edges | {("hub", "u3"), ("hub", "far"), ("u1", "u1")})


def test_influence_solves_its_equations(spark):
    edges = graph()
    users = sorted({u for e in edges for u in e} | {"alone"})
    at = {u: i for i, u in enumerate(users)}
    step = np.zeros((len(users), len(users)))
    for owner, friend in edges:
        if owner != friend:
            step[at[friend], at[owner]] = 1
    out = step.sum(0)
    step = np.where(out, step / np.maximum(out, 1), 1 / len(users))
    want = np.linalg.solve(np.eye(len(users)) - 0.85 * step, np.full(len(users), 0.15 / len(users)))
    df = spark.createDataFrame(edges + edges[:9], "owner string, friend string")
    got = {r.user: r.score for r in influence_scores(df, spark.createDataFrame([("alone",), ("u1",)], "name string")).collect()}
    assert set(got) == set(users)
    assert all(got[u] == pytest.approx(want[at[u]], rel=1e-3) for u in users)
    empty = spark.createDataFrame([], "owner string, friend string")
    assert influence_scores(empty, empty.select("owner")).collect() == []


def test_influence_sends_no_table_to_every_task(spark):
    df = spark.createDataFrame(graph(), "owner string, friend string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        scores = influence_scores(df, df.select("owner")).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert sum(r.score for r in scores) == pytest.approx(1, rel=1e-3)


@pytest.mark.parametrize("block", [2048, 4])
def test_suggestions_by_mutual_friends(spark, block):
    edges = graph()
    lists = defaultdict(set)
    for owner, friend in edges:
        lists[owner].add(friend)
    want = set()
    for user, own in lists.items():
        counts = Counter(c for f in own - {user} for c in lists.get(f, set()) - {f} if c != user and c not in own)
        ranked = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10]
        want |= {(user, c, n, rank) for rank, (c, n) in enumerate(ranked, 1)}
    got = suggest_friends(spark.createDataFrame(edges, "owner string, friend string"), block=block).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("block", [2048, 3])
def test_products_of_one_order(spark, block):
    rnd = random.Random(4)
    orders = {f"o{i}": {f"p{rnd.randrange(15)}" for _ in range(rnd.randrange(1, 6))} for i in range(60)}
    orders["huge"] = {f"p{i}" for i in range(40)}
    pairs = Counter(p for own in orders.values() for a, b in combinations(own, 2) for p in ((a, b), (b, a)))
    total = Counter(p for own in orders.values() for p in own)
    want = set()
    for product in total:
        ranked = sorted((-n, other) for (own, other), n in pairs.items() if own == product)[:5]
        want |= {(product, other, -n, -n / total[product], rank) for rank, (n, other) in enumerate(ranked, 1)}
    rows = [(o, p) for o, own in orders.items() for p in own for _ in range(2)]
    got = sales.bought_together(spark.createDataFrame(rows, "order_id string, product_id string"), block=block).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_repeated_deliveries_replace_documents(spark, tmp_path):
    store = f"file:{tmp_path}/store"
    first = spark.createDataFrame([(f"o{i}", i) for i in range(30)], "order_id string, total int").repartition(4)
    for delivery, docs in ((1, first), (1, first.limit(7)), (2, first.where("total < 9").withColumn("total", -F.col("total"))), (2, first.limit(0))):
        assert sales.deliver(docs, partial(sales._open_folder, store, delivery)) == docs.count()
    got = {r.order_id: r.total for r in stored_documents(spark, store, "order_id").collect()}
    assert got == {f"o{i}": -i if i < 9 else i for i in range(30)}


def test_documents_show_only_when_complete(spark, tmp_path):
    writer = DocumentWriter(str(tmp_path / "store"), 1)
    writer.write(pa.RecordBatch.from_pydict({"k": ["a"]}))
    assert all(p.name.startswith("_") for p in (tmp_path / "store").iterdir())
    writer.close()
    assert [tuple(r) for r in stored_documents(spark, str(tmp_path / "store"), "k").collect()] == [("a",)]


def test_region_function_over_any_number_of_rules(spark):
    """Both forms of the SQL function agree; the addresses and ranges are made up for the test."""
    rules = spark.createDataFrame([(0, 5, "low"), (16777216, 16777300, "a"), (16777301, 50331647, "b"), (2**32 - 9, 2**32 - 1, "z")],
                                  "lo long, hi long, province string")
    ips = ["0.0.0.5", "0.0.0.6", "1.0.0.84", "1.0.0.85", "2.9.8.7", "3.0.0.0", "255.255.255.250", "300.1.1.1", "::1", "1.0.0",
           "99999999999999999999.0.0.1", "", None]
    spark.createDataFrame([(i,) for i in ips], "ip string").createOrReplaceTempView("some_ips")
    names = [access.register_region_function(spark, rules, f"province_{n}", max_rows=n) for n in (0, 100)]
    got = spark.sql(f"SELECT ip, {names[0]}(ip) AS a, {names[1]}(ip) AS b FROM some_ips").collect()
    assert len(got) == len(ips) and all(r.a == r.b for r in got)
    assert [r.a for r in sorted(got, key=lambda r: ips.index(r.ip))] == ["low", "unknown", "a", "b", "b", "unknown", "z"] + ["unknown"] * 6


def test_codes_depend_on_the_key_and_hide_the_address(spark):
    rows = [(1, "1.2.3.4", "/a?b#c", None), (2, "1.2.3.4", "/a#c?b", 2**60 + 1), (3, "-", "/a", 5)]
    df = spark.createDataFrame(rows, "line_id long, client_ip string, url string, bytes long").withColumns(
        {"request_time": F.current_timestamp(), "method": F.lit("GET"), "status": F.lit(200)})
    one, other = (sorted(access.pseudonymize(df, key).collect(), key=lambda r: r.line_id) for key in (b"k1", b"k2"))
    assert one[0].client == one[1].client != one[2].client and not {r.client for r in one} & {r.client for r in other}
    assert [r.page for r in one] == ["/a"] * 3 and [r.bytes for r in one] == [None, 2**60 + 1, 5]
    assert "1.2.3.4" not in str(one)

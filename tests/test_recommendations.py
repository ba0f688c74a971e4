"""Recommendations find products that were held back, and cell deletes reach cells without a name."""

from __future__ import annotations

import random

from quarry.operators.cells import surviving_puts
from quarry.plans.recommendations import interest, recommend

ACTS = ("user_id long, click_product_id long, order_product_ids array<long>, pay_product_ids array<long>")


def test_interest_adds_up_all_kinds_of_action(spark):
    rows = [(1, 5, None, None), (1, 5, None, None), (1, None, [5, 6], None), (1, None, None, [6]), (2, None, None, None), (2, None, [], None)]
    got = {tuple(r) for r in interest(spark.createDataFrame(rows, ACTS)).collect()}
    assert got == {(1, 5, 5.0, False), (1, 6, 8.0, True)}


def test_held_back_products_are_recommended(spark):
    """Users of made-up taste groups know most products of their group; the one held back comes back."""
    rnd = random.Random(5)
    start = 2**40
    groups = [range(start + g * 12, start + g * 12 + 12) for g in range(6)]
    known, held = [], {}
    for user in range(start, start + 240):
        liked = rnd.sample(groups[user % 6], 8)
        held[user] = liked[0]
        known += [(user, p, float(rnd.randint(1, 9)), True) for p in liked[1:]] + [(user, rnd.choice(groups[rnd.randrange(6)]), 1.0, False)]
    known += [(None, start, 1.0, False), (start, None, 1.0, False)]
    df = spark.createDataFrame(known, "user_id long, product_id long, weight double, bought_before boolean").dropDuplicates(["user_id", "product_id"])
    got = recommend(df, n=12).collect()
    assert len(got) == 240 * 12 == len({(r.user_id, r.product_id) for r in got})
    assert {r.rank for r in got} == set(range(1, 13))
    found = {(r.user_id, r.product_id) for r in got if not r.bought_before}
    assert sum((u, p) in found for u, p in held.items()) > 0.9 * len(held)
    assert recommend(df.limit(0)).collect() == []


def test_cell_delete_without_a_family(spark):
    rows = [("r", None, "q", 1, "a", "put"), ("r", None, "q", 2, "b", "put"), ("r", "f", "q", 2, "c", "put"), ("r", None, "q", 3, None, "delete_cell")]
    log = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version long, value string, op string")
    assert {tuple(r) for r in surviving_puts(log).collect()} == {("r", None, "q", 1, "a"), ("r", "f", "q", 2, "c")}

"""Clusters, best matches and codes of vectors against plain computations on all pairs."""

import hashlib
import math

import numpy as np
import pytest

from quarry.llm.bit_plane_clusters import cluster_vectors, from_planes, plane_products, to_planes
from quarry.llm.block_search import best_matches, build_blocks, search_blocks
from quarry.llm.integer_vectors import exact_products
from quarry.llm.vector_codes import encode_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, numbers string, planes string"
ODD = [None, [], [None] + [1.0] * 63, [float("nan")] * 64, [float("-inf")] + [0.5] * 63, [1e30] * 64]


def table(n=900, seed=1):
    """Made-up vectors around a few centres, some repeated, and odd ones; ids run backwards."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 64)) / 8
    rows = (centres[rng.integers(12, size=n)] + rng.normal(size=(n, 64)) / 20).astype(np.float32)
    rows[n // 2:n // 2 + n // 5] = rows[0]
    vectors = [[float(x) for x in row] for row in rows] + ODD + [[0.25] * 8]
    return [(5000 - i, v, None if i % 7 == 0 else i % 3, "x", None) for i, v in enumerate(vectors)]


def usable(rows, scale):
    return {i: [math.floor(x * scale) for x in v] for i, v, *_ in rows
            if v is not None and all(x is not None and abs(x) < 1e6 for x in v)}


def digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def nearest(row, others):
    far = ((others - row) ** 2).sum(1)
    return int(far.argmin()), int(far.min())


def test_products_of_any_size():
    rng = np.random.default_rng(5)
    for size in (3, 1 << 12, 1 << 27):
        a, b = rng.integers(-size, size + 1, (2, 70, 64))
        assert (exact_products(a, b) == a @ b.T).all()
        planes = int(size).bit_length() + 1
        assert (from_planes(to_planes(a, planes)) == a).all()
        assert (plane_products(to_planes(a, planes), to_planes(b, planes)) == a @ b.T).all()


def test_clusters(spark):
    rows = table()
    held = {i: np.array(v) for i, v in usable(rows, 256).items() if len(v) == 64}
    order = sorted(held, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = np.array([held[i] for i in order[:40]])
    for _ in range(5):
        near = {i: nearest(v, centroids)[0] for i, v in held.items()}
        for c in set(near.values()):
            own = np.array([held[i] for i in held if near[i] == c])
            centroids[c] = own.sum(0) // len(own)
    want = {i: nearest(v, centroids) for i, v in held.items()}
    inertia = {c: sum(d for o, d in want.values() if o == c) for c in range(40)}
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {tuple(r) for r in got} == {
        (i, c, d, inertia[c], sum(inertia.values()), digest(centroids[c])) for i, (c, d) in want.items()}
    assert len(got) == len(held)


def test_codes(spark):
    rows = table()
    held = {i: np.array(v).reshape(4, 16) for i, v in sorted(usable(rows, 1024).items()) if len(v) == 64}
    books = np.array(list(held.values())[:256]).transpose(1, 0, 2).copy()
    for _ in range(4):
        near = np.array([[nearest(part, book)[0] for part, book in zip(v, books)] for v in held.values()])
        for part in range(4):
            for entry in set(near[:, part]):
                own = np.array(list(held.values()))[near[:, part] == entry, part]
                books[part, entry] = own.sum(0) // len(own)
    want = {}
    for i, v in held.items():
        found = [nearest(part, book) for part, book in zip(v, books)]
        want[i] = "".join(f"{e:02x}" for e, _ in found), sum(d for _, d in found)
    labels = {i: label for i, _, label, *_ in rows}
    sums = {label: sum(d for i, (_, d) in want.items() if labels[i] == label) for label in (None, 0, 1, 2)}
    got = encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    others = {i for i, v in usable(rows, 1024).items() if len(v) != 64}
    assert {tuple(r) for r in got} == {(i, *found, sums[labels[i]], digest(books.ravel())) for i, found in want.items()} | {
        (i, None, None, sums[labels[i]], digest(books.ravel())) for i in others}
    assert len(got) == len(held) + len(others)


@pytest.mark.parametrize("most_rows", [1 << 17, 60])
def test_best_matches(spark, most_rows):
    rows = table()
    held = {i: np.array(v, int) for i, v in usable(rows, 1024).items()}
    want = set()
    for query in (i for i in held if i % 20 == 0):
        found = sorted((-int(held[query] @ v), i) for i, v in held.items() if i != query and len(v) == len(held[query]))
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(found[:10], 1)}
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = best_matches(vectors, vectors.where("vec_id % 20 = 0"), most_rows=most_rows).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_search_passes_over_blocks_that_reach_too_little(spark):
    """Made-up clusters far from each other: a query scores its own cluster's blocks and few others."""
    import pyarrow as pa
    rng = np.random.default_rng(2)
    numbers = np.repeat(np.eye(8, 64, dtype=np.int64) * 1000, 256, axis=0) + rng.integers(-20, 20, (2048, 64))
    blocks = build_blocks(pa.table({
        "vec_id": np.arange(2048), "numbers": pa.array(list(numbers)), "width": [64] * 2048, "shard": [0] * 2048}))
    held = [(np.array(i), np.array(v).reshape(-1, 64)) for i, v in zip(blocks["ids"].to_pylist(), blocks["numbers"].to_pylist())]
    highest, lowest = (np.array(blocks[c].to_pylist()) for c in ("highest", "lowest"))
    least = np.full(8, -(1 << 63))
    query, score, ids, scored = search_blocks(
        np.arange(8) * 256, numbers[::256], least, highest, lowest, held, 10)
    products = numbers[::256] @ numbers.T
    products[np.arange(8), np.arange(8) * 256] = -(1 << 40)
    assert (score.reshape(8, 10) == -np.sort(-products, 1)[:, :10]).all() and (products[query, ids] == score).all()
    assert scored <= 8 * 7 < 8 * len(held)


def test_few_rows_repeated_ids_and_none(spark):
    one, two = [0.5] * 64, [-0.25] * 64
    rows = [(1, one, 1, "", ""), (1, one, 1, "", ""), (100, two, 1, "", ""), (None, one, None, None, None)]
    vectors, empty = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)
    assert sorted((r.vec_id or 0, r.distance) for r in cluster_vectors(vectors).collect()) == [(0, 0), (1, 0), (1, 0), (100, 0)]
    assert {r.label_error for r in encode_vectors(vectors).collect()} == {0}
    got = best_matches(vectors, vectors.where("vec_id = 100")).collect()
    assert [tuple(r) for r in got] == [(100, 1, 1, -512 * 256 * 64), (100, 2, 1, -512 * 256 * 64)]
    assert cluster_vectors(empty).collect() == encode_vectors(empty).collect() == best_matches(empty, empty).collect() == []
    odd = spark.createDataFrame([(i, v, 1, "", "") for i, v in enumerate(ODD) if v != []], SCHEMA)
    assert cluster_vectors(odd).collect() == encode_vectors(odd).collect() == best_matches(odd, odd).collect() == []

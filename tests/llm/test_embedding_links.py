"""Embedding links against the cosine of every two vectors."""

import numpy as np
import pytest

from quarry.llm import embedding_links
from quarry.llm.embedding_links import link_embeddings, spanning_links

SCHEMA = "vec_id long, embedding array<float>, id int, n string, vector string"


def vectors():
    """Made-up clusters of near copies among random vectors, with odd rows."""
    rng = np.random.default_rng(8)
    out = list(rng.normal(size=(500, 16)))
    for spread, n in ((0.02, 40), (0.1, 60), (0.13, 80), (0.0, 30)):
        centre = rng.normal(size=16)
        out += list(centre + spread * np.linalg.norm(centre) * rng.normal(size=(n, 16)) / 2)
    rows = [[float(x) for x in np.float32(v)] for v in out]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    return [(1000 - i, v, 1, None, "x") for i, v in enumerate(rows + odd)]


def expected(rows, least):
    good = [(i, v) for i, v, *_ in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    held = np.array([v for _, v in good], np.float64)
    held /= np.linalg.norm(held, axis=1)[:, None]
    linked = held @ held.T >= least
    np.fill_diagonal(linked, False)
    ids = np.array([i for i, _ in good])
    roots = dict(zip(*spanning_links(*(ids[x] for x in np.nonzero(linked | np.eye(len(ids), dtype=bool)))).to_numpy().T))
    counts = dict(zip(ids, linked.sum(1)))
    return {i: (int(counts.get(i, 0)), int(roots.get(i, i))) for i, *_ in rows}


@pytest.mark.parametrize("block", [4096, 16])
def test_links(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_links, "BLOCK_ROWS", block)
    rows = vectors()
    want = expected(rows, 0.9)
    got = link_embeddings(spark.createDataFrame(rows, SCHEMA), list_rows=64).collect()
    assert len(got) == len(rows)
    assert all(r.n_links <= want[r.vec_id][0] and r.kept == (r.vec_id == r.component_id) for r in got)
    assert sum(r.n_links for r in got) >= 0.97 * sum(n for n, _ in want.values())
    assert sum(r.component_id == want[r.vec_id][1] for r in got) >= 0.97 * len(rows)


def test_pairs_among_many_lists(spark):
    """Made-up pairs with a cosine of 0.91, in some 330 lists: nearly all are found, and both ends count them."""
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 1000, 16))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(1)[:, None] * a
    b = 0.91 * a + np.sqrt(1 - 0.91 ** 2) * b / np.linalg.norm(b, axis=1)[:, None]
    rows = [(i, v.tolist(), 1, None, "x") for i, v in enumerate(np.concatenate([a, b]))]
    links = link_embeddings(spark.createDataFrame(rows, SCHEMA), list_rows=6, sample_rows=400).collect()
    component = {r.vec_id: r.component_id for r in links}
    got = {r.vec_id: r.n_links for r in links}
    assert all((got[i] > 0) == (got[i + 1000] > 0) for i in range(1000))
    assert sum(component[i] == component[i + 1000] for i in range(1000)) >= 990


def test_repeated_id_and_no_vectors(spark):
    one = [1.0, 2.0]
    rows = [(1, one, 1, "", ""), (1, one, 1, "", ""), (2, one, 1, "", ""), (None, one, None, None, None)]
    got = sorted(map(tuple, link_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 0, None, True)]
    assert [tuple(r) for r in link_embeddings(spark.createDataFrame([(4, None, 1, "", "")], SCHEMA)).collect()] == [(4, 0, 4, True)]
    assert link_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rare_lengths_and_unlike_vectors_of_one_id(spark):
    rows = [(i, [1.0, 0.1 * i], 1, "", "") for i in range(3)] + [(7, [1.0, 2.0, 3.0], 1, "", ""), (8, [1.0, 2.0, 3.0], 1, "", "")]
    rows += [(1, [0.0, -5.0], 1, "", "")]
    got = sorted(map(tuple, link_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == [(0, 2, 0, True), (1, 0, 1, True), (1, 2, 0, False), (2, 2, 0, False), (7, 1, 7, True), (8, 1, 7, False)]

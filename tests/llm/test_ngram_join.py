"""Near duplicates against a comparison of every two sets."""

import random
import re

import numpy as np
import pytest

from quarry.llm import ngram_join
from quarry.llm.common import components
from quarry.llm.hashing import shingles, word_hashes
from quarry.llm.ngram_join import bands_of, near_duplicates, signatures

SCHEMA = "doc_id long, text string, n_shingles int, component_id string, id string"


def sets_of(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(words, len(found))
    return {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if found else set()


def expected(rows, words, percent):
    sets = [sets_of(r[1], words) for r in rows]
    root = {r[0]: r[0] for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            b, (x, y) = sets[j], (rows[i][0], rows[j][0])
            if a and b and None not in (x, y) and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(x), find(y)))
                root[y] = x
    return sorted(((r[0], len(s), None if r[0] is None else find(r[0])) for r, s in zip(rows, sets)), key=str)


def edited(rng, words, share):
    return [w if rng.random() > share else f"e{rng.randrange(9**9)}" for w in words]


def corpus():
    """Made-up texts of many sizes with chains of edited copies, shared passages and odd rows."""
    rng = random.Random(1)
    passage, rows = [f"p{i}" for i in range(60)], []
    for _ in range(25):
        text = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 3, 6, 9, 14, 30, 80, 400]))]
        for _ in range(rng.randint(1, 9)):
            rows.append(" ".join(text).upper() if rng.random() < 0.2 else "\t".join(text))
            text = edited(rng, text, rng.choice([0, 0.005, 0.02, 0.05]))
        rows.append(" ".join(passage + text[:20]))
    rows += [None, "", " \n", "a b", "A  b", "a b c", "long " * 100_000, "é  x ü " * 20]
    rng.shuffle(rows)
    out = [(3 * i, t, 1, None, "x") for i, t in enumerate(rows)]
    return out + [(None, rows[0], 1, "", ""), (3, rows[1], 1, None, "x"), (6, "another text of row six", None, None, None)]


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_like_brute_force(spark, words, percent):
    rows = corpus()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), words=words, percent=percent).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, words, percent)


def test_large_clusters_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 300)
    monkeypatch.setattr(ngram_join, "HELD", 500)
    monkeypatch.setattr("quarry.llm.common.PART_BYTES", 5000)
    rows = corpus()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), words=4, percent=85).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, 4, 85)


def meet(a, b, percent, band):
    (keys, marks), (others, sketches) = signatures(a, percent, band), signatures(b, percent, band)
    _, at, to = np.intersect1d(keys, others, return_indices=True)
    return (np.bitwise_count(marks[at] ^ sketches[to]) < ngram_join.RUN).any()


def test_similar_sets_share_a_signature_and_its_sketch():
    rng = np.random.default_rng(5)
    for percent in (80, 85):
        for _ in range(1500):
            n = int(rng.integers(6, 400))
            both = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
            most = len(both) * (100 - percent) // percent
            more = np.unique(rng.integers(0, 2**63, most, dtype=np.uint64))
            cut = int(rng.integers(0, most + 1))
            a, b = np.union1d(both, more[:cut]), np.union1d(both, more[cut:])
            if most:
                shared = set(bands_of(len(a), percent)) & set(bands_of(len(b), percent))
                assert any(meet(a, b, percent, i) for i in shared)


def test_sketch_links_connect_near_sketches():
    rng = np.random.default_rng(3)
    keys = np.sort(rng.integers(0, 60, 900)).astype(np.uint64)
    seeds = rng.integers(0, 2**32, 9, dtype=np.uint64)
    marks = seeds[rng.integers(0, 9, 900)] ^ (np.uint64(1) << rng.integers(0, 32, 900, dtype=np.uint64))
    links = ngram_join.sketch_links(keys, marks, np.arange(900))
    near = (keys[:, None] == keys) & (np.bitwise_count(marks[:, None] ^ marks) < ngram_join.RUN)
    assert near[links[:, 0], links[:, 1]].all()

    def roots(pairs):
        root = np.arange(900)
        while True:
            low = root.copy()
            np.minimum.at(low, pairs[:, 0], root[pairs[:, 1]])
            np.minimum.at(low, pairs[:, 1], root[pairs[:, 0]])
            if (low == root).all():
                return root
            root = low

    assert (roots(links) == roots(np.argwhere(near))).all()


def test_words_across_parts(monkeypatch):
    text = "one Two\tthree  four five six " * 9
    whole = word_hashes(text)
    monkeypatch.setattr("quarry.llm.hashing._PART", 10)
    assert (word_hashes(text) == whole).all() and len(whole) == 54
    assert len(shingles(text, 4)) == 6


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7), (200, 200), (300, 301), (301, 300)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90, 200: 200, 300: 300, 301: 300}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []

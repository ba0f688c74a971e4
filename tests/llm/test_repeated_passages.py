"""Repeated passages against a dictionary of every string."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm import repeated_passages
from quarry.llm.repeated_passages import in_order, shared_columns, triggers, without_repeats

SCHEMA = "doc_id long, text string, row int, places string, n_bytes long"


def expected(rows, length):
    data = [(r[1] or "").encode() for r in rows]
    times = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for (doc_id, *_), d in zip(rows, data):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if times[d[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = int((gone & ~np.append(False, gone[:-1])).sum())
        out.append((doc_id, len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def corpus():
    """Made-up texts with shared passages, edits, few letters, periods and odd rows."""
    rng = random.Random(9)
    letters = lambda n, of="abcdefgh é": "".join(rng.choices(of, k=n))
    passages = [letters(n) for n in (20, 29, 30, 31, 45, 200)]
    texts = [letters(rng.randint(0, 60)) + rng.choice(passages)[rng.randint(0, 9):] + letters(rng.randint(0, 60)) for _ in range(120)]
    texts += [letters(150, "ab") for _ in range(10)] + ["ab" * 100, "b" + "ab" * 60, "x" * 29, "x" * 30, "x" * 31, "y" * 3000]
    texts += [t[:40] + "#" + t[41:] for t in texts[:20]] + [texts[0], texts[1], None, "", "é" * 15, "é" * 15]
    rows = [(i, t, 1, None, 2) for i, t in enumerate(texts)]
    return rows + [rows[3], (4, "other text of the same id", 1, "", 2), (None, texts[5], None, None, None)]


@pytest.mark.parametrize("held, part", [(1 << 20, 1 << 22), (128, 50)])
def test_like_brute_force(spark, monkeypatch, held, part):
    monkeypatch.setattr(repeated_passages, "HELD", held)
    monkeypatch.setattr("quarry.llm.common.PART_BYTES", 10 * held)
    monkeypatch.setattr(repeated_passages, "PART", part)
    rows = corpus()
    got = without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), length=30).drop("kept").collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, 30)


def test_order_of_strings():
    rng = np.random.default_rng(2)
    for n, letters in ((0, 2), (1, 2), (5000, 3)):
        rows = rng.integers(0, letters, (n, 9)).astype(np.uint8)
        order, common = in_order(rows)
        texts = [rows[i].tobytes() for i in order]
        assert texts == sorted(texts)
        assert list(common[1:]) == [next((i for i in range(9) if a[i] != b[i]), 9) for a, b in zip(texts, texts[1:])]


def test_shared_strings_around_triggers():
    rng = np.random.default_rng(3)
    around = rng.integers(0, 2, (300, 16)).astype(np.uint8)
    left, right = rng.integers(0, 7, 300), rng.integers(3, 11, 300)
    strings = {(i, c): (c, around[i, c:c + 10].tobytes()) for i in range(300) for c in range(7) if 6 - c <= left[i] and c + 4 <= right[i]}
    times = Counter(strings.values())
    for i, (low, high) in enumerate(shared_columns(around, left, right, 10)):
        shared = [c for c in range(7) if times.get(strings.get((i, c)), 0) > 1]
        assert (low, high) == ((shared[0], shared[-1]) if shared else (-1, -1))


def test_every_string_holds_a_trigger():
    rng = np.random.default_rng(1)
    for letters in (1, 2, 250):
        data = rng.integers(0, letters, 2000).astype(np.uint8)
        places, _ = triggers(data, 30)
        assert all(((places >= i) & (places <= i + 20)).any() for i in range(len(data) - 29))


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []

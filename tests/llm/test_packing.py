"""Packing: every token once, in gapless sequences, near the least number of them."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from quarry.llm.packing import best_fit, evolve, fitness, pack_documents

SCHEMA = "doc_id long, text string, length int, bin string, item long"


def test_pieces_and_places(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["the", "Quick", "brün", "x1", "\n", "don't", "  "], k=rng.randint(1, 400))) for _ in range(300)]
    texts += [None, "", "a" * 3000, "word " * 20_000, "中文 字 " * 500, "a <|endoftext|> b", "tab\t\tend  ", texts[0], "a" + " " * 1_200_000 + "b"]
    rows = [(i, t, 1, None, 5) for i, t in enumerate(texts)] + [(0, texts[0], None, "", None), (None, texts[1], 1, "x", 5)]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), size=256).collect()

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for doc_id, text, *_ in rows:
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 256 or 256
        cuts = [0, *range(first, len(ids), 256), len(ids)]
        want += [(doc_id, i, low, high - low, zlib.crc32(ids[low:high].tobytes()))
                 for i, (low, high) in enumerate(zip(cuts[:-1], cuts[1:]))]
    assert sorted([tuple(r)[:5] for r in got], key=str) == sorted(want, key=str)

    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.01 * sum(r.length for r in got) / 256 + 2


def test_evolution_beats_or_equals_best_fit():
    rng = np.random.default_rng(3)
    for low, high in ((20, 60), (30, 45), (1, 100)):
        lengths = rng.integers(low, high, 400)
        plain = np.full(400, -1)
        best_fit(lengths, np.argsort(-lengths, kind="stable"), plain, 100)
        found = evolve(lengths, [], 100, seed=1, rounds=60)
        assert (found >= 0).all() and np.bincount(found, lengths).max() <= 100
        assert fitness(lengths, found) >= fitness(lengths, plain)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).collect() == []

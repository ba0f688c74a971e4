"""Source mixing: targets, full schedule and limits on small rows."""

import math
import re
from collections import defaultdict

import pytest

from quarry.llm.mixing import golden_step, mix_sources, mixed_documents, schedule, words_taken

SCHEMA = "doc_id long, source string, text string, size int, target string"


def reshared_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Targets found by handing the excess on, round after round."""
    sources = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sources) if sizes[s]}
    left, target, free = share * sum(sizes.values()), {}, set(weight)
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total >= most * sizes[s]}
        if not over:
            target |= {s: left * weight[s] / total for s in free}
            break
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


def rows():
    out = [(i, f"s{i % 5}", "w " * (7 * i % 90), 1, "x") for i in range(300)]
    out += [(1000 + i, "big", "é\tx\n" * 40, None, None) for i in range(200)]
    out += [(2000, None, "a b", 1, ""), (2001, None, None, 1, ""), (2002, "empty", "  ", 1, ""),
            (2003, "S0", "one", 1, ""), (2004, "s1", "v " * 20_000, 1, ""), (5, "s0", "w " * 35, 1, "x"),
            (None, "s2", "no id", 1, "x")]
    return out


def test_words_taken(spark):
    given = rows()
    got = words_taken(spark.createDataFrame(given, SCHEMA), block_words=64).collect()
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = defaultdict(int)
    for _, source, text, *_ in given:
        sizes[source] += count(text)
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((r[0] or -1, count(r[2])) for r in given)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    target = reshared_targets(sizes)
    source_of = {(r[0], count(r[2])): r[1] for r in given}
    taken = defaultdict(int)
    for r in got:
        source = source_of[r.doc_id, r.size]
        taken[source] += r.taken
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(target.get(source, 0))
    for source in target:
        assert abs(taken[source] - target[source]) <= 1


def test_mix_is_gapless_and_repeatable(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    first, again = (sorted(map(tuple, mix_sources(d, block_words=64)[0].collect()))
                    for d in (docs, docs.repartition(7)))
    assert first == again
    assert {r[0] for r in first} == set(range(max(r[0] for r in first) + 1))


def test_schedule_spreads_every_source(spark):
    blocks = spark.createDataFrame([(1, 0, 600), (2, 600, 300), (3, 900, 100)],
                                   "source_no int, first_cell long, n_blocks long")
    got = schedule(blocks, 1000).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1000))
    for source, n in ((1, 600), (2, 300), (3, 100)):
        at = [r.position for r in got if r.source_no == source]
        assert [r.block for r in got if r.source_no == source] == list(range(n))
        for upto in range(0, 1001, 50):
            assert abs(sum(p < upto for p in at) - upto * n / 1000) < math.log(1000)


def test_golden_step_visits_every_cell():
    for n in (1, 2, 3, 10, 97, 1000):
        assert len({i * golden_step(n) % n for i in range(n)}) == n


def test_empty_table(spark):
    assert words_taken(spark.createDataFrame([], SCHEMA)).collect() == []


def test_source_without_words_takes_its_weight(spark):
    """Weights go round all sources: ``b`` has 1 and ``c`` 2, though ``a`` has no words to give."""
    rows = [(1, "a", " ", 1, "x"), *[(i, s, "w " * 10, 1, "x") for i, s in enumerate("b" * 6 + "c" * 6, 2)]]
    got = {r.source_size and r.doc_id: r.target for r in words_taken(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0] == 0 and got[2] == pytest.approx(60) and got[13] == pytest.approx(120)


def test_documents_come_in_the_order_of_the_mix(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).where("doc_id <> 2004")
    options = {"block_words": 64}
    at = {r.doc_id: r.position for r in words_taken(docs, **options).collect()}
    mixed = mixed_documents(docs, part_blocks=50, **options)
    assert mixed.columns == docs.columns and mixed.rdd.getNumPartitions() > 1
    got = [r.doc_id for r in mixed.collect()]
    first = {doc: at[doc] for doc in reversed(got)}
    assert {doc for doc, place in at.items() if place is not None} == set(got)
    order = list(dict.fromkeys(got))
    assert [first[doc] for doc in order] == sorted(first[doc] for doc in order)

"""The character model against a direct Kneser-Ney on small texts, and the classifier on made-up prose and junk."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm import perplexity as P

TRAIN = ["the cat sat on the mat", "the dog sat on the log", "a\ncat", "", None, "ähm 中文 the end", "tttttttt"]
OTHER = ["the bat sat", "xyz", None, "中"]


def direct_probabilities(train):
    """p(gram) for any gram of characters, from plain dictionaries."""
    counts = {P.ORDER: Counter()}
    for text in train:
        padded = "\n" * (P.ORDER - 1) + (text or "")
        counts[P.ORDER].update(padded[i:i + P.ORDER] for i in range(len(text or "")))
    for k in range(P.ORDER - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    discounts = {k: P._discounts(*[sum(c == i for c in counts[k].values()) for i in (1, 2, 3, 4)]) for k in counts}

    def p(gram):
        if not gram:
            return 1 / P.SYMBOLS
        k, of = len(gram), counts[len(gram)]
        take = lambda c: discounts[k][min(c, 3) - 1]
        same = {g: c for g, c in of.items() if g[:-1] == gram[:-1]}
        if not same:
            return p(gram[1:])
        total, c = sum(same.values()), of.get(gram, 0)
        return (c - take(c) if c else 0) / total + sum(map(take, same.values())) / total * p(gram[1:])

    return p


def test_surprise_like_direct_model(spark):
    rows = [(i, t, i < len(TRAIN)) for i, t in enumerate(TRAIN + OTHER)]
    docs = spark.createDataFrame(rows, "id long, text string, train boolean")
    grams = P.gram_probabilities(P.count_grams(docs.select("text", "train")))
    p = direct_probabilities(TRAIN)
    for most_frequent in (10**6, 40, 0):
        got = {r.id: r for r in P.score_texts(docs.select("id", "text"), grams, most_frequent).collect()}
        for i, text, _ in rows:
            padded = "\n" * (P.ORDER - 1) + (text or "")
            want = -sum(math.log(p(padded[j:j + P.ORDER])) for j in range(len(text or "")))
            assert got[i].surprise == pytest.approx(want, rel=1e-5)
            assert got[i].n_chars == len(text or "")


def test_probabilities_add_up():
    p = direct_probabilities(TRAIN)
    letters = {c for t in TRAIN for c in t or ""}
    assert sum(p("the" + c) for c in letters) + (P.SYMBOLS - len(letters)) * p("theЖ") == pytest.approx(1)


def test_long_text_in_parts(monkeypatch):
    text = "abcdefghij" * 7
    whole = next(P.coded_grams([text]))[2].tolist()
    monkeypatch.setattr(P, "CHUNK", 16)
    assert [c for _, _, codes in P.coded_grams([text]) for c in codes] == whole


def corpus():
    """Made-up prose with some symbol junk, labelled in part."""
    rng = random.Random(4)
    words = ["river", "stone", "walks", "quiet", "morning", "under", "the", "a", "old", "bridge", "sings"]
    prose = [" ".join(rng.choices(words, k=rng.randint(20, 90))) + "." for _ in range(400)]
    junk = ["".join(rng.choices("#$%&*!|QXZ", k=300)) for _ in range(20)]
    docs = [(i, t, "en", "x", 0.5) for i, t in enumerate(prose + junk)]
    docs += [(900, None, None, None, None), (901, "", "en", "", 1.0), (902, prose[0], "xx", None, None),
             (None, prose[1], "en", None, None), (3, prose[3], "en", "x", 0.5)]
    labels = [(i, 1, 0) for i in range(300)] + [(i, 0, 0) for i in range(400, 410)] + [(None, 1, 0), (5, 1, 0), (6, None, 0)]
    return docs, labels


def test_classifier_drops_junk_only(spark):
    docs, labels = corpus()
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, trusted string, perplexity double")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = P.classify_quality(docs, labels).collect()
    assert len(got) == docs.count()
    junk = [r for r in got if r.doc_id is not None and 400 <= r.doc_id < 420]
    rest = [r for r in got if r not in junk]
    assert not any(r.kept for r in junk)
    assert sum(not r.kept for r in rest) <= 0.02 * len(rest)
    assert all(r.kept for r in got if not r.n_chars)


def test_toxicity_is_that_of_the_worst_window(spark, monkeypatch):
    monkeypatch.setattr(P, "CHUNK", 40)
    texts = ["the cat sat on the mat " * 6, "xyz the dog", "", None, "cat", "the bat sat on the cat 中文 and the log " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    codes = [[c for _, _, found in P.coded_grams([t]) for c in found.tolist()] for t in texts]
    ratio = {c: float(c % 7 - 4) for c in sorted({c for own in codes for c in own})}
    grams = spark.createDataFrame([(c, 1 + i % 9, -1.0, r) for i, (c, r) in enumerate(ratio.items())],
                                  "code long, n long, logp double, ratio double")
    for most_frequent in (10**6, 50, 0):
        got = {r.id: r for r in P.score_texts(docs, grams, most_frequent).collect()}
        for i, own in enumerate(codes):
            sums = [sum(ratio[c] for c in own[max(0, j - P.WINDOW + 1):j + 1]) for j in range(len(own))]
            assert got[i].toxicity == (pytest.approx(max(sums)) if sums else None), (most_frequent, i)
            assert (got[i].n_chars, got[i].surprise) == (len(own), len(own))


def test_classifier_drops_prose_with_insults(spark):
    """The insulted texts are made up for the test: usual prose with one or two insults."""
    rng = random.Random(5)
    docs, labels = corpus()
    for i in range(1000, 1060):
        words = docs[i - 1000][1].split()
        words.insert(rng.randrange(len(words)), rng.choice(["you idiot", "worthless scum"]))
        docs.append((i, " ".join(words), "en", "x", 0.5))
    labels += [(i, 1, 1) for i in range(1000, 1030)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, trusted string, perplexity double")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in P.classify_quality(docs, labels).collect()}
    assert not any(got[i] for i in range(1000, 1060))
    # Either threshold is the largest value of some 60 documents, which one in 60 others passes.
    assert sum(not got[i] for i in range(400)) <= 0.05 * 400


def test_nothing_stranger_than_all_trusted_texts_stays(spark):
    """Long prose that ends in more and more repeated words, made up for the test."""
    docs, labels = corpus()
    docs += [(2000 + i, " ".join(d[1] for d in docs[300:320]) + " Of" * i, "en", "x", 0.5) for i in range(60)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, trusted string, perplexity double")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in P.classify_quality(docs, labels).collect()}
    strangest = max(got[i].perplexity for i in range(300) if i != 6)
    stranger = [got[i] for i in range(2000, 2060) if got[i].perplexity > strangest]
    assert stranger and not any(r.kept for r in stranger)


def test_nothing_trusted_or_empty(spark):
    docs = spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [(r.doc_id, r.kept) for r in P.classify_quality(docs, labels).collect()] == [(1, True)]
    assert P.classify_quality(docs.where(F.lit(False)), labels).collect() == []

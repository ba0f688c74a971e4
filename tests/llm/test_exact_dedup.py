"""Exact duplicates against a brute-force grouping of small rows."""

import hashlib
import re

from pyspark.sql import functions as F

from quarry.llm.exact_dedup import copy_groups

SCHEMA = "doc_id long, text string, kept string, keep_id int"


def expected(rows):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows]
    out = []
    for (doc_id, *_), text in zip(rows, texts):
        ids = [r[0] for r, t in zip(rows, texts) if t == text and r[0] is not None]
        keep = min(ids, default=None)
        out.append((doc_id, keep, texts.count(text), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def found(df):
    return sorted([tuple(r) for r in df.collect()], key=str)


ROWS = [
    (5, "a  b", "x", 1), (3, "a\tb", None, 2), (9, "a b", None, None), (4, " a b", "y", 3), (1, "", "", 1),
    (2, None, None, None), (7, "é\n\nü", "", 1), (7, "é ü", "", 1), (None, "a b", None, 1), (None, "alone", None, 1),
    (11, "long " * 50_000, None, 1), (10, "long  " * 50_000, None, 1), (12, "\u00a0", None, 0), (13, "A b", None, 0),
]


def test_groups_like_brute_force(spark):
    assert found(copy_groups(spark.createDataFrame(ROWS, SCHEMA))) == expected(ROWS)


def test_colliding_digests_do_not_merge_texts(spark):
    weak = lambda text: F.length(text)
    assert found(copy_groups(spark.createDataFrame(ROWS, SCHEMA), digest=weak)) == expected(ROWS)


def test_empty_table(spark):
    assert found(copy_groups(spark.createDataFrame([], SCHEMA))) == []

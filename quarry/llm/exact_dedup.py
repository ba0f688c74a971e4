"""Exact duplicates: group by a 128-bit content hash, compare the bytes inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import checkpointed

#: Runs of white space other than one plain space; a single space is its own replacement.
_SPACE_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _SPACE_RUNS, " ")


def md5_128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = md5_128) -> DataFrame:
    """One row per document with the copy that stays of its group.

    Returns ``doc_id``, ``keep_id`` (the smallest id among documents of equal
    normalised text), ``group_size``, ``kept`` and ``text_sha256``.

    The texts are grouped by ``digest`` and by their bytes, so two different
    texts of one digest are two groups. That aggregation combines copies before
    its shuffle: a group holding a third of all rows sends one text per task.
    Documents find their group by digest and SHA-256, without their texts.

    Null and empty texts are equal. Rows that repeat an id with equal text are
    all counted and all ``kept`` where theirs is the smallest id; a null id
    stays only in a group that has no other. An empty table gives no rows.
    Other columns are not read.
    """
    text = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("_text"))
    keys = checkpointed(rows.select(
        "doc_id", digest(F.col("_text")).alias("_digest"), F.sha2("_text", 256).alias("text_sha256")))
    groups = (
        rows.groupBy(digest(F.col("_text")).alias("_digest"), "_text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("_digest", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return keys.join(groups, ["_digest", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

"""A text corpus made ready for training: filtered, without copies, mixed and packed.

Each stage takes the documents that its predecessor left and returns a
DataFrame, which is written before the next stage reads it. Rows that share an
id share its fate in the first three stages. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, mixing, ngram_join, packing, perplexity
from quarry.llm.common import rows_with_ids
from quarry.session import new_output_dir
from quarry.sources.tables import read_table


def usual_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose perplexity is usual for their language and that hold no toxic passage; null and empty texts stay."""
    judged = perplexity.classify_quality(docs, read_table(spark, folder, "labels"))
    return rows_with_ids(docs, judged.where("kept").select("doc_id"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts; null and empty texts are equal."""
    kept = exact_dedup.copy_groups(docs).where("kept").select("doc_id")
    return rows_with_ids(docs, kept).dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; texts without words are no copies."""
    groups = ngram_join.near_duplicates(docs)
    return rows_with_ids(docs, groups.where("doc_id <=> component_id").select("doc_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the order of the mix, as often as it takes them; one that it takes in part has only those words.

    Texts without words are in no mix.
    """
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", usual_quality),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written to a new folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The corpus operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import (
    bit_plane_clusters,
    block_search,
    embedding_links,
    exact_dedup,
    html_text,
    license_scan,
    mixing,
    ngram_join,
    packing,
    perplexity,
    repeated_passages,
    url_rules,
    vector_codes,
)
from quarry.sources.tables import read_table

#: Host, path prefix and verdict of the crawl's URL rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document and whether it is usual for its language."""
    return perplexity.classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document."""
    return mixing.words_taken(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page's URL."""
    rules = spark.createDataFrame(URL_RULES, url_rules.RULE_SCHEMA)
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined by sets of four-word shingles that are 85 percent alike or more."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"), words=4, percent=85)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors joined by cosines of 0.9 or more."""
    return embedding_links.link_embeddings(read_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article on every page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of 200 bytes that stand elsewhere too."""
    return repeated_passages.without_repeats(read_table(spark, folder, "documents")).drop("kept")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster of forty."""
    return bit_plane_clusters.cluster_vectors(read_table(spark, folder, "embeddings"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return block_search.best_matches(vectors, vectors.where("vec_id % 100 = 0"))


def short_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector in four bytes."""
    return vector_codes.encode_vectors(read_table(spark, folder, "embeddings"))

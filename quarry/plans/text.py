"""Text jobs: word counts, inverted index, keywords, characters, search, compaction.

Tokens are the pieces of a line split on single spaces, trailing empty pieces
dropped; no case folding or punctuation stripping. Counting aggregates
partially before the shuffle, so even the most frequent word costs one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import code_points, tokens
from quarry.operators.relational import materialize, search_lines as contains_filter
from quarry.operators.windows import top_n_per_group
from quarry.session import new_output_dir, prepare
from quarry.sources.files import compact_files, file_inventory as list_files, input_bytes, write_text
from quarry.sources.tables import read_table, table_path


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "text_lines")


def words(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per token of ``line``, with the ``keep`` columns."""
    return lines.select(*keep, F.explode(tokens("line")).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def run_word_count(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Word counts of a text table, written as ``word<TAB>count`` lines and as Parquet."""
    counts = count_words(text_lines(spark, source))
    counts.write.mode("errorifexists").parquet(f"{output}/table")
    result = spark.read.parquet(f"{output}/table")
    write_text(result, f"{output}/text", ["word", "occurrences"])
    return result


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every word over all text lines."""
    return run_word_count(spark, folder, new_output_dir(spark, "word_count"))


def term_counts(lines: DataFrame) -> DataFrame:
    return words(lines, "file_name").groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("occurrences"))


def run_term_doc_counts(spark: SparkSession, source: str, output: str) -> DataFrame:
    term_counts(text_lines(spark, source)).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def term_doc_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word in each file."""
    return run_term_doc_counts(spark, folder, new_output_dir(spark, "term_doc_counts"))


def postings(counts: DataFrame) -> DataFrame:
    """Per word, ``(file_name, occurrences)`` entries sorted by file name."""
    return counts.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("file_name", "occurrences"))).alias("postings")
    )


def run_inverted_index(spark: SparkSession, source: str, output: str) -> DataFrame:
    postings(term_counts(text_lines(spark, source))).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """For each word, the files holding it and its count in each."""
    return run_inverted_index(spark, folder, new_output_dir(spark, "inverted_index"))


def keywords(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words of each file that set it apart: frequent there (TF) and in few other files (IDF).

    A word that every file holds scores 0 and is never a keyword.
    """
    files = lines.select("file_name").distinct().count()
    counts = materialize(term_counts(lines).where("word <> ''"))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holding")).where(F.col("holding") < files)
    score = F.round(F.col("occurrences") * F.log(F.lit(files) / F.col("holding")), 6)
    scored = counts.join(holding, "word").select("file_name", "word", "occurrences", score.alias("score")).where("score > 0")
    return top_n_per_group(scored, ["file_name"], [F.desc("score"), F.asc("word")], n)


def file_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten keywords of every text file."""
    return keywords(text_lines(spark, folder))


def char_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every Unicode code point over all lines."""
    lines = text_lines(spark, folder)
    return lines.select(F.explode(code_points("line")).alias("ch")).groupBy("ch").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def search_lines(spark: SparkSession, folder: str, needle: str = "c++") -> DataFrame:
    """Lines containing ``needle`` literally, case-sensitive."""
    return contains_filter(text_lines(spark, folder), "line", needle)


def compact_small_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the text table as files of about 128 MB (fewer when smaller); rows unchanged."""
    source = table_path(folder, "text_lines")
    out = new_output_dir(spark, "compact_small_files")
    compact_files(spark, text_lines(spark, folder), input_bytes(spark, source), out)
    return spark.read.parquet(out)


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts are written by file name into a folder tree, then listed recursively."""
    out = new_output_dir(spark, "file_inventory")
    lines = text_lines(spark, folder)
    counts = term_counts(lines).withColumn("dir", F.substring_index("file_name", "/", 2))
    counts.write.mode("errorifexists").partitionBy("dir").parquet(out)
    return list_files(spark, out)

"""Short codes for vectors: each part by its nearest entry of a codebook, computed in whole numbers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import checkpointed
from quarry.llm.integer_vectors import SUMS, GroupSums, exact_products, integer_vectors, matrix, new_means


def nearest_entries(numbers: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the first of equally near ones, and their squared distance."""
    far = (book ** 2).sum(1) - 2 * exact_products(numbers, book)
    return far.argmin(1), far.min(1) + (numbers ** 2).sum(1)


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """The code of every vector, in whole numbers of 1/``scale``.

    Vectors are cut into ``parts`` equal parts, each with a codebook that starts
    as that part of the vectors with the ``entries`` smallest ids (at most 256).
    Each of the ``rounds`` gives every part to its nearest entry, the first of
    equally near ones, and moves entries to the mean of their parts, rounded
    down. An entry without parts stays.

    Returns ``vec_id``, ``code`` (two hexadecimal digits a part), ``error``
    (squared distances summed over the parts), ``label_error`` (errors summed
    over rows with one label; null is a label) and ``codebooks_sha256`` (of all
    entries' components in decimal, joined by commas).

    Tasks return one row of sums per entry and round. Vectors that are null or
    hold null, non-finite or huge components are left out. Those whose length
    isn't the most common one that can be cut so have a null code and error.
    Rows that repeat an id are vectors of their own; null ids come last. An
    empty table gives no rows.
    """
    rows = checkpointed(integer_vectors(vectors, id_col, vector_col, scale, F.col(label_col).alias("label")))
    size = F.size("numbers")
    common = rows.where((size > 0) & (size % parts == 0)).groupBy(size.alias("size")).count().orderBy(
        F.desc("count"), "size").first()
    width = common["size"] if common else parts
    fit, step = rows.where(size == width), width // parts
    starts = fit.orderBy(F.col("vec_id").asc_nulls_last(), "numbers").limit(entries).select("numbers").collect()
    first = np.array([r.numbers for r in starts], np.int64).reshape(-1, parts, step)
    # All codebooks in one table: those of the first part, then those of the second.
    books, n = first.transpose(1, 0, 2).reshape(-1, step), len(first)

    def nearest(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        numbers = matrix(batch["numbers"], width)
        for part in range(parts):
            own = numbers[:, part * step:(part + 1) * step]
            yield own, *nearest_entries(own, books[part * n:(part + 1) * n])

    def moved(books: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = GroupSums(len(books), step)
            for batch in batches:
                for part, (own, entry, _) in enumerate(nearest(batch, books)):
                    sums.add(part * n + entry, own)
            yield from sums.batches()

        return new_means(fit.select("numbers").mapInArrow(add, SUMS), books)

    for _ in range(rounds if n else 0):
        books = moved(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(nearest(batch, books))
            digits = np.stack([entry for _, entry, _ in found], 1).astype(np.uint8).tobytes().hex()
            codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(codes, pa.string()), pa.array(sum(far for _, _, far in found))],
                ["vec_id", "label", "code", "error"])

    schema = rows.select("vec_id", "label").schema.simpleString()[7:-1].replace(":", " ")
    coded = fit.mapInArrow(assign, f"{schema}, code string, error long")
    coded = checkpointed(coded.unionByName(rows.where(size != width).select("vec_id", "label"), allowMissingColumns=True))
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

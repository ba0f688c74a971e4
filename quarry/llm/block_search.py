"""The rows with the highest inner products for each query, from blocks of rows in the order of what they can reach."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import checkpointed
from quarry.llm.integer_vectors import exact_products, integer_vectors, lists, matrix

BLOCKS = "width int, shard int, ids array<long>, numbers array<long>, highest array<long>, lowest array<long>"
MATCHES = "query_id long, version long, vec_id long, score long"
#: Rows of a block, and queries that a task answers at once.
BLOCK_ROWS = 128
QUERIES = 2048
LEAST = -(1 << 63)


def build_blocks(rows: pa.Table) -> pa.Table:
    """Rows of one shard in blocks of neighbours, each with the range of every component.

    Each row goes to the most alike of a few rows of the shard, and rows are cut
    into blocks in that order: the more alike a block's rows, the closer its
    ranges tell what they can reach.
    """
    width = rows["width"][0].as_py()
    numbers, ids = matrix(rows["numbers"], width), rows["vec_id"].to_numpy()
    pivots = numbers[np.argsort(ids, kind="stable")[::BLOCK_ROWS]].astype(float)
    far = (pivots ** 2).sum(1) - 2 * numbers.astype(float) @ pivots.T
    order = np.lexsort((ids, far.argmin(1)))
    cuts = [order[low:low + BLOCK_ROWS] for low in range(0, len(order), BLOCK_ROWS)]
    parts = [numbers[cut] for cut in cuts]
    return pa.table({
        "width": pa.array([width] * len(cuts), pa.int32()),
        "shard": pa.array([rows["shard"][0].as_py()] * len(cuts), pa.int32()),
        "ids": pa.array([ids[cut] for cut in cuts], pa.list_(pa.int64())),
        "numbers": pa.array([part.ravel() for part in parts], pa.list_(pa.int64())),
        "highest": lists(np.stack([part.max(0) for part in parts])),
        "lowest": lists(np.stack([part.min(0) for part in parts])),
    })


def first_rows(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores, the smaller id first among equal ones."""
    order = np.lexsort((ids, -score, query))
    starts = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - starts < k]


def search_blocks(own: np.ndarray, asked: np.ndarray, least: np.ndarray, highest: np.ndarray, lowest: np.ndarray,
                  blocks: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Query places, scores and ids of the ``k`` best rows of at least ``least``, and how many blocks were scored.

    What a block can reach for a query is the sum, over components, of the
    larger product with the block's highest and lowest value. A query goes
    through blocks from the highest such sum down, at first one, then twice as
    many at a time, until the sums fall below its ``k``-th best score. A row
    with the query's ``own`` id is no match.
    """
    reach = exact_products(np.maximum(asked, 0), highest) + exact_products(np.minimum(asked, 0), lowest)
    order = np.argsort(-reach, axis=1, kind="stable")
    query, score, ids = (np.zeros(0, np.int64) for _ in range(3))
    low, step, scored = 0, 1, 0
    while low < len(blocks):
        some = order[:, low:low + step]
        asking, place = np.nonzero(np.take_along_axis(reach, some, 1) >= least[:, None])
        if not len(asking):
            break
        block = some[asking, place]
        by_block = np.argsort(block, kind="stable")
        found = [(query, score, ids)]
        for part in np.split(by_block, np.flatnonzero(np.diff(block[by_block])) + 1):
            who, (members, numbers) = asking[part], blocks[block[part[0]]]
            scores = exact_products(asked[who], numbers)
            row, column = np.nonzero((scores >= least[who, None]) & (members != own[who, None]))
            found.append((who[row], scores[row, column], members[column]))
            scored += len(part)
        query, score, ids = (np.concatenate(x) for x in zip(*found))
        best = first_rows(query, score, ids, k)
        query, score, ids = query[best], score[best], ids[best]
        who, start, n = np.unique(query, return_index=True, return_counts=True)
        least = least.copy()
        least[who[n == k]] = score[start[n == k] + k - 1]
        low, step = low + step, 2 * step
    return query, score, ids, scored


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                 vector_col: str = "embedding", scale: int = 1024, most_rows: int = 1 << 17) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the highest inner products.

    Components count as whole numbers of 1/``scale``, rounded down. Returns
    ``query_id``, ``rank`` (from 1; of equal scores the smaller id comes first),
    ``vec_id`` and ``score``. A row with the query's own id is no match. Queries
    with fewer than ``k`` other rows get all of them.

    Rows are dealt to shards, sixteen times the square root of all rows each
    (``most_rows`` at most), and stored in blocks. Each query first asks one
    shard. The score of its ``k``-th match there lets the other shards pass over
    blocks that can't reach it, so the result is that of comparing all rows.

    Rows that are null, without id, or hold null, non-finite or huge components
    take no part. Vectors are compared with those of equal length. Rows that
    repeat an id are matches of their own; queries that repeat one are answered
    once for each different vector. An empty table gives no rows.
    """
    width = F.size("numbers").alias("width")
    rows = integer_vectors(vectors, id_col, vector_col, scale).where("vec_id is not null")
    n = vectors.count()
    shards = max(1, math.ceil(n / min(most_rows, 16 * math.sqrt(n)))) if n else 1
    shard = F.pmod(F.xxhash64("vec_id", "numbers"), F.lit(shards)).cast("int").alias("shard")
    index = checkpointed(rows.select(F.col("vec_id").cast("long"), F.col("numbers").cast("array<long>"), width, shard)
                         .groupBy("width", "shard").applyInArrow(build_blocks, BLOCKS))
    asks = integer_vectors(queries, id_col, vector_col, scale).where("vec_id is not null").distinct()
    asks = checkpointed(asks.select(F.col("vec_id").cast("long").alias("query_id"), F.xxhash64("numbers").alias("version"),
                                    F.col("numbers").cast("array<long>"), width, shard))
    turns = asks.count() // (32 * QUERIES) + 1

    def search(blocks: pa.Table, asked: pa.Table) -> pa.Table:
        found = {name: [np.zeros(0, np.int64)] for name in ("query_id", "version", "vec_id", "score")}
        if len(blocks) and len(asked):
            size = asked["width"][0].as_py()
            highest, lowest = matrix(blocks["highest"], size), matrix(blocks["lowest"], size)
            held = [(np.asarray(i.values), np.asarray(v.values).reshape(-1, size) if size else np.zeros((len(i), 0), np.int64))
                    for i, v in zip(blocks["ids"], blocks["numbers"])]
            for low in range(0, len(asked), QUERIES):
                some = asked.slice(low, QUERIES)
                own = some["query_id"].to_numpy()
                query, score, ids, _ = search_blocks(own, matrix(some["numbers"], size), some["least"].to_numpy(),
                                                     highest, lowest, held, k)
                for name, values in zip(found, (own[query], some["version"].to_numpy()[query], ids, score)):
                    found[name].append(values)
        return pa.table({name: np.concatenate(values) for name, values in found.items()})

    def matches(blocks: DataFrame, asked: DataFrame) -> DataFrame:
        keys = ["width", "shard", "turn"]
        return blocks.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, MATCHES)

    turn = F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(turns)).cast("int").alias("turn")
    near = checkpointed(matches(index.withColumn("turn", F.lit(0)),
                                asks.withColumns({"turn": F.lit(0), "least": F.lit(LEAST).cast("long")})))
    least = near.groupBy("query_id", "version").agg(
        F.when(F.count(F.lit(1)) == k, F.min("score")).otherwise(F.lit(LEAST)).alias("least"))
    others = F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), F.col("shard"))).alias("shard")
    rest = asks.join(least, ["query_id", "version"], "left").select(
        "query_id", "version", "numbers", "width", others, turn, F.coalesce("least", F.lit(LEAST)).alias("least"))
    every_turn = F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn")
    best = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    return (near.unionByName(matches(index.select("*", every_turn), rest))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

"""Clusters of vectors around centroids, with distances from counted bits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import checkpointed
from quarry.llm.integer_vectors import SUMS, GroupSums, integer_vectors, lists, matrix, new_means

#: Components of a vector: the bits of one plane.
WIDTH = 64
#: Vectors compared with all centroids at once; their counts stay in the processor's cache.
ROWS = 1024


def to_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Bit ``i`` of all 64 components of a row as one number, for each ``i``; the last is the sign."""
    bits = [np.packbits((numbers >> i & 1).astype(np.uint8), axis=1, bitorder="little") for i in range(planes)]
    return np.stack([b.view("<u8")[:, 0] for b in bits], axis=1)


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The components that :func:`to_planes` packed."""
    last = planes.shape[1] - 1
    total = np.zeros((len(planes), WIDTH), np.int64)
    for i in range(last + 1):
        column = np.ascontiguousarray(planes[:, i]).astype("<u8")
        bits = np.unpackbits(column.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int64)
        total += (-bits if i == last else bits) << i
    return total


def plane_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows behind the planes ``a`` and ``b``.

    A bit of a component in plane ``i`` and one in plane ``j`` add 2^(i+j) where
    both are set; a sign's plane counts as negative. Pairs of planes with one
    weight are counted together.
    """
    last = a.shape[1] - 1, b.shape[1] - 1
    total = np.zeros((len(a), len(b)), np.int64)
    for weight in range(sum(last) + 1):
        count = np.zeros(total.shape, np.int16)
        for i in range(max(0, weight - last[1]), min(last[0], weight) + 1):
            both = np.bitwise_count(a[:, i, None] & b[None, :, weight - i])
            if (i == last[0]) != (weight - i == last[1]):
                count -= both
            else:
                count += both
        total += count.astype(np.int64) << weight
    return total


def nearest_centroid(planes: np.ndarray, squares: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, the first of equally near ones, and their squared distance."""
    other, own = to_planes(centroids, planes.shape[1]), (centroids ** 2).sum(1)
    near, far = np.zeros(len(planes), np.int64), np.zeros(len(planes), np.int64)
    for low in range(0, len(planes), ROWS):
        distance = own - 2 * plane_products(planes[low:low + ROWS], other)
        near[low:low + ROWS] = distance.argmin(1)
        far[low:low + ROWS] = distance.min(1)
    return near, far + squares


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 40,
                    rounds: int = 5, scale: int = 256, seed: int = 2) -> DataFrame:
    """The cluster of every vector with 64 components, in whole numbers of 1/``scale``.

    Centroids start as the ``clusters`` vectors whose ``seed`` and id have the
    smallest SHA-256. Each of the ``rounds`` gives every vector to its nearest
    centroid, the first of equally near ones, and moves centroids to the mean of
    their vectors, rounded down. A centroid without vectors stays.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all; null where
    a long can't hold them) and ``centroid_sha256`` (of the final centroid's
    components in decimal, joined by commas).

    Tasks pack vectors into bit planes once, and in each round return one row of
    sums per cluster. Vectors that are null, of another length, or hold null,
    non-finite or huge components are left out. Rows that repeat an id are
    vectors of their own; a null id is one that no centroid starts from while
    others are left. An empty table gives no rows.
    """
    rows = integer_vectors(vectors.where(F.size(vector_col) == WIDTH), id_col, vector_col, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = rows.orderBy(order.asc_nulls_last(), "numbers").limit(clusters).collect()
    schema = rows.select("vec_id").schema.simpleString()[7:-1].replace(":", " ")
    if not starts:
        return rows.select("vec_id").withColumns({
            "cluster": F.lit(0), "distance": F.lit(0).cast("long"), "cluster_inertia": F.lit(0).cast("long"),
            "inertia": F.lit(0).cast("long"), "centroid_sha256": F.lit("")})
    centroids = np.array([r.numbers for r in starts], np.int64)
    most, least = rows.agg(F.max(F.array_max("numbers")), F.min(F.array_min("numbers"))).first()
    planes = max(most, -least).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = matrix(batch["numbers"], WIDTH)
            packed = lists(to_planes(numbers, planes).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], packed, pa.array((numbers ** 2).sum(1))], ["vec_id", "planes", "square"])

    packed = checkpointed(rows.mapInArrow(pack, f"{schema}, planes array<long>, square long"))

    def near(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        held = matrix(batch["planes"], planes).view(np.uint64)
        return held, *nearest_centroid(held, batch["square"].to_numpy(), centroids)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = GroupSums(len(centroids), WIDTH)
            for batch in batches:
                held, cluster, _ = near(batch, centroids)
                sums.add(cluster, from_planes(held))
            yield from sums.batches()

        return new_means(packed.select("planes", "square").mapInArrow(add, SUMS), centroids)

    for _ in range(rounds):
        centroids = moved(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = near(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = checkpointed(packed.mapInArrow(assign, f"{schema}, cluster int, distance long"))
    sums = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    digests = packed.sparkSession.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
        "cluster int, centroid_sha256 string")
    return (assigned.join(F.broadcast(sums.join(digests, "cluster")), "cluster")  # a row per cluster
            .join(F.broadcast(assigned.agg(F.try_sum("distance").alias("inertia"))))
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))

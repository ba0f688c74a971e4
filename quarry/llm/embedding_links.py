"""Near duplicates among embeddings: inverted lists with product-quantised residuals, exact cosine at the end."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import checkpointed, components

#: Vectors of a list that one task compares at once.
BLOCK_ROWS = 4096


class Index(NamedTuple):
    """Coarse centroids, and for each subspace of the residuals its code words."""

    centroids: np.ndarray
    words: np.ndarray


def nearest(rows: np.ndarray, centroids: np.ndarray, n: int = 1) -> np.ndarray:
    """Numbers of each row's ``n`` nearest centroids, the nearest first."""
    out = []
    for low in range(0, len(rows), 8192):
        far = (centroids ** 2).sum(1) - 2 * rows[low:low + 8192] @ centroids.T
        some = np.argpartition(far, min(n, far.shape[1]) - 1, axis=1)[:, :n]
        out.append(np.take_along_axis(some, np.argsort(np.take_along_axis(far, some, 1), 1), 1))
    return np.concatenate(out) if out else np.zeros((0, n), int)


def k_means(rows: np.ndarray, k: int, rounds: int, rng: np.random.Generator) -> np.ndarray:
    """At most ``k`` centroids of ``rows``."""
    centroids = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        near = nearest(rows, centroids)[:, 0]
        sizes = np.bincount(near, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, rows)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def train_index(sample: np.ndarray, lists: int, subspaces: int, seed: int = 7) -> Index:
    """Fit the index to a sample of unit vectors."""
    rng = np.random.default_rng(seed)
    centroids = k_means(sample, lists, 8, rng)
    parts = np.array_split(sample - centroids[nearest(sample, centroids)[:, 0]], subspaces, axis=1)
    width = max(p.shape[1] for p in parts)
    words = np.zeros((subspaces, min(256, len(sample)), width))
    for i, part in enumerate(parts):
        words[i, :, :part.shape[1]] = k_means(part, 256, 5, rng)
    return Index(centroids, words)


def encode(index: Index, rows: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the rows' residuals, and how far each row is from what its codes stand for."""
    residuals = rows - index.centroids[near]
    codes, left = np.zeros((len(rows), len(index.words)), np.uint8), np.zeros(len(rows))
    for i, part in enumerate(np.array_split(residuals, len(index.words), axis=1)):
        words = index.words[i][:, :part.shape[1]]
        codes[:, i] = nearest(part, words)[:, 0]
        left += ((part - words[codes[:, i]]) ** 2).sum(1)
    return codes, np.sqrt(left)


def linked_pairs(index: Index, number: int, asking: np.ndarray, members: np.ndarray, codes: np.ndarray,
                 error: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of an asking and a member vector of list ``number`` with a cosine of ``least``.

    The table look-up gives the cosine with what a member's codes stand for. It
    is off by the member's ``error`` at most, so no pair is lost before the
    exact cosine is computed.
    """
    rows, columns = [], []
    cuts = np.cumsum([p.shape[1] for p in np.array_split(members[:1], len(index.words), axis=1)])[:-1]
    for low in range(0, len(asking), 256):
        some = asking[low:low + 256]
        about = np.repeat((some @ index.centroids[number])[:, None], len(members), 1)
        for i, part in enumerate(np.split(some, cuts, axis=1)):
            about += (part @ index.words[i][:, :part.shape[1]].T)[:, codes[:, i]]
        row, column = np.nonzero(about + error >= least - 1e-9)
        exact = np.einsum("ij,ij->i", some[row], members[column]) >= least
        rows.append(low + row[exact])
        columns.append(column[exact])
    return np.concatenate(rows), np.concatenate(columns)


def spanning_links(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """At most one link per vector that joins all that the pairs of ids ``a``, ``b`` join."""
    ids, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[:len(a)], places[len(a):]
    root = np.arange(len(ids))
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return pd.DataFrame({"id": ids, "root": ids[root]})


def link_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9,
                    probes: int = 8, list_rows: int = 256, most_lists: int = 4096, sample_rows: int = 20_000,
                    subspaces: int = 8) -> DataFrame:
    """Vectors with a cosine of ``least`` or more are linked.

    Returns a row per vector: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id that links reach) and ``kept``
    (whether that is its own).

    The index is fitted to at most ``sample_rows`` vectors. Every vector joins
    the list of its nearest centroid and is compared with the lists of its
    nearest ``probes`` ones, or as many as the square root of all lists if that is
    more: the more lists there are, the more of them part near vectors. A link
    counts for both of its ends, whichever of them finds it. Equal vectors are compared once and counted as
    often as they occur. A long list is dealt to blocks, each compared in a task
    of its own; tasks return counts and spanning links, never all pairs.

    Vectors of one length are compared, each length with an index of its own.
    Vectors that are null, zero or with null or non-finite parts link with
    nothing. Rows that repeat an id are separate vectors. An empty table gives no
    rows.
    """
    parts = F.col(vector_col).cast("array<double>")
    norm = F.sqrt(F.aggregate(parts, F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.select(F.col(id_col).alias("vec_id"), parts.alias("vector"), norm.alias("norm"), F.size(parts).alias("width"))
    good = rows.where("vec_id is not null and norm > 0 and norm < double('infinity')")
    usable = F.coalesce(F.expr("vec_id is not null and norm > 0 and norm < double('infinity')"), F.lit(False))
    result = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for width, in sorted(good.select("width").distinct().collect()):
        result = result.unionByName(_links_of_one_length(
            good.where(F.col("width") == width), width, least, probes, list_rows, most_lists, sample_rows, subspaces))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links_of_one_length(good: DataFrame, width: int, least: float, probes: int, list_rows: int, most_lists: int,
                         sample_rows: int, subspaces: int) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for usable vectors of ``width`` parts; equal ones share a number, ``id``."""
    distinct = checkpointed(good.groupBy("vector").agg(
        F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"), F.first("norm").alias("norm"))
        .select(F.monotonically_increasing_id().alias("id"), "least_id", "copies",
                F.transform("vector", lambda x: x / F.col("norm")).alias("vector"), F.col("vector").alias("given")))
    n = distinct.count()
    sample = distinct.select("vector").orderBy(F.xxhash64("given")).limit(sample_rows).toPandas()
    lists = min(most_lists, n // list_rows + 1, len(sample))
    index = train_index(np.stack(sample.vector.to_numpy()), lists, min(subspaces, width))
    probes = min(max(probes, math.ceil(math.sqrt(lists))), len(index.centroids))

    def place(frames):
        for frame in frames:
            near = nearest(np.stack(frame.vector.to_numpy()), index.centroids, probes)
            yield frame[["id", "copies", "vector"]].assign(near=near.tolist())

    placed = checkpointed(distinct.select("id", "copies", "vector").mapInPandas(
        place, "id long, copies long, vector array<double>, near array<int>"))
    sizes = placed.groupBy(F.col("near")[0].alias("list")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    asked = placed.select("id", "copies", "vector", F.col("near").alias("probed"), F.posexplode("near").alias("rank", "list"))
    asks = asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / (8 * BLOCK_ROWS)).alias("turns"))
    sizes = F.broadcast(sizes.join(asks, "list"))  # most_lists rows at most
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    turn = F.pmod(F.xxhash64("id", F.lit(1)), F.col("turns")).cast("int")
    members = asked.where("rank = 0").join(sizes, "list").select(
        "id", "copies", "vector", "probed", "list", block.alias("block"),
        F.explode(F.expr("sequence(0, int(turns) - 1)")).alias("turn"), F.lit(True).alias("member"))
    asking = asked.join(sizes, "list").select(
        "id", "copies", "vector", F.slice("probed", 1, 1).alias("probed"), "list",
        F.explode(F.expr("sequence(0, int(blocks) - 1)")).alias("block"),
        turn.alias("turn"), F.lit(False).alias("member"))

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        own, other = frame[frame.member], frame[~frame.member]
        if not len(own) or not len(other):
            return pd.DataFrame({"id": [], "root": [], "n": []}).astype("int64")
        held, ids, asks = np.stack(own.vector.to_numpy()), own.id.to_numpy(), other.id.to_numpy()
        codes, error = encode(index, held, np.full(len(held), key[0]))
        counts, links = np.zeros(len(other), np.int64), pd.DataFrame({"id": asks, "root": asks})
        probed, homes, back = np.stack(own.probed.to_numpy()), np.stack(other.probed.to_numpy())[:, 0], np.zeros(len(own), np.int64)
        for low in range(0, len(other), 1024):
            row, column = linked_pairs(index, key[0], np.stack(other.vector.to_numpy()[low:low + 1024]), held, codes, error, least)
            apart = asks[low + row] != ids[column]
            row, column = low + row[apart], column[apart]
            np.add.at(counts, row, own.copies.to_numpy()[column])
            # Members that don't ask in the other's own list have their side of the link from here.
            lists_asking, home = np.unique(homes[low:low + 1024], return_inverse=True)
            at = np.minimum(np.searchsorted(lists_asking, probed), len(lists_asking) - 1)
            member, place = np.nonzero(lists_asking[at] == probed)
            asks_there = np.zeros((len(own), len(lists_asking)), bool)
            asks_there[member, at[member, place]] = True
            alone = ~asks_there[column, home[row - low]]
            np.add.at(back, column[alone], other.copies.to_numpy()[row[alone]])
            links = spanning_links(np.append(links.id, asks[row]), np.append(links.root, ids[column]))
        found = links.merge(pd.DataFrame({"id": asks, "n": counts}), "left", "id").fillna(0).astype("int64")
        return pd.concat([found, pd.DataFrame({"id": ids, "root": ids, "n": back})[back > 0]])

    found = checkpointed(members.unionByName(asking).groupBy("list", "block", "turn")
                         .applyInPandas(compare, "id long, root long, n long"))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    reached = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "given", "least_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("group"))
    names = reached.groupBy("group").agg(F.min("least_id").alias("component"))
    return good.join(reached.join(names, "group"), F.col("vector") == F.col("given")).select(
        "vec_id", F.col("n").cast("long").alias("n_links"), F.col("component").alias("component_id"))

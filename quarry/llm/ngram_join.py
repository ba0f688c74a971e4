"""Near duplicates: a Jaccard join of word n-gram sets by PartEnum signatures."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import checkpointed, components, text_parts
from quarry.llm.hashing import mix, shingles

#: Signatures that a task holds before it passes them on.
HELD = 1 << 21
#: Shingles of a block of texts that are compared in one task.
BLOCK_SHINGLES = 1 << 21
#: Parts of the feature domain that share a sketch.
RUN = 4


def bands(most: int, percent: int) -> np.ndarray:
    """Smallest sizes of the size bands up to ``most``: similar sets are in one band or in neighbours."""
    lows = [1]
    while lows[-1] <= most:
        lows.append(lows[-1] * 100 // percent + 1)
    return np.array(lows)


def bands_of(size: int, percent: int) -> list[int]:
    """The bands a set takes part in: its own, as the smaller of a pair, and the one below, as the larger."""
    own = int(np.searchsorted(bands(size, percent), size, "right")) - 1
    return [own, own - 1] if own > 0 else [own]


def signatures(found: np.ndarray, percent: int, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of a set in a band, and a sketch for each.

    In a band, the sets of a pair differ in at most k features, so of
    more than k parts of the feature domain, those left over hold the same
    features in both sets, and each part's features make a signature. There are
    as many parts over as a set is likely to have empty ones, so empty parts
    count only in sets that have more.

    Parts stand in runs of ``RUN``. Where a run has fewer differences than
    parts, one of its parts is the same in both sets, and all parts over are in
    such runs. So two sets of ``percent`` similarity or more that differ share
    a signature whose sketches, the parities of the run's features in 32
    classes, differ in fewer than ``RUN`` bits. Texts that have only a passage
    in common share signatures too, but hardly ever sketches.
    """
    differ = (int(bands(len(found), percent)[band]) * 100 // percent) * (100 - percent) // percent
    if not differ:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    spare = 2 + differ // 40 if percent >= 85 else 2 + differ // 20
    parts = differ + 1 + spare
    part = ((found >> np.uint64(11)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part)
    begins = np.flatnonzero(np.diff(part[order], prepend=-1))
    named = part[order][begins]
    out = mix(np.add.reduceat(mix(found[order]), begins) ^ mix((named + (band << 32)).astype(np.uint64)))
    sketches = np.zeros(parts // RUN + 1, np.uint64)
    runs = np.flatnonzero(np.diff(part[order] // RUN, prepend=-1))
    bits = np.uint64(1) << (found[order] & np.uint64(31))
    sketches[part[order][runs] // RUN] = np.bitwise_xor.reduceat(bits, runs)
    if parts - len(begins) > spare:
        empty = np.setdiff1d(np.arange(parts), named)
        out = np.append(out, mix(mix((empty + (band << 32)).astype(np.uint64))))
        named = np.append(named, empty)
    return out, sketches[named // RUN]


def _same(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys' smallest ids, and links from the other ids of a key to it."""
    order = np.lexsort((ids, keys))
    first = np.append(True, np.diff(keys[order]) != 0)[:len(keys)]
    least = ids[order][first][np.cumsum(first) - 1]
    links = np.stack([ids[order], least], 1)[~first]
    return order[first], np.unique(links[links[:, 0] != links[:, 1]], axis=0)


def sketch_links(keys: np.ndarray, sketches: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Links that join the ids of each key that pairs of near sketches connect; keys come sorted.

    All keys are searched side by side. In each round, one id of a key, if
    possible one reached before, reaches those near it and leaves. A key is done
    when all its ids are reached, so a group of copies takes few rounds.
    """
    links = [np.zeros((0, 2), np.int64)]
    sizes = np.diff(np.append(np.flatnonzero(np.append(True, np.diff(keys) != 0)[:len(keys)]), len(keys)))
    reached, more = np.zeros(len(keys), bool), sizes > 1
    stay = np.repeat(more, sizes)
    while stay.any():
        sketches, ids, reached, sizes = sketches[stay], ids[stay], reached[stay], sizes[more]
        begins, n = np.cumsum(sizes) - sizes, len(ids)
        pivots = np.maximum.reduceat(np.arange(n) + n * reached, begins) % n
        pivot = np.repeat(pivots, sizes)
        near = ~reached & (np.bitwise_count(sketches ^ sketches[pivot]) < RUN)
        near[pivots] = False
        links.append(np.stack([ids[near], ids[pivot[near]]], 1))
        reached |= near
        rest = ~reached
        rest[pivots] = False
        sizes_left = sizes - 1
        more = (np.add.reduceat(rest, begins, dtype=np.int64) > 0) & (sizes_left > 1)
        stay = np.repeat(more, sizes)
        stay[pivots] = False
        sizes = sizes_left
    return np.concatenate(links)


def set_keys(found: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """The set's bands, each with a number for the set in that band; equal sets have equal numbers."""
    whole = hashlib.md5(found.tobytes())
    out = []
    for band in bands_of(len(found), percent) if len(found) else ():
        own = whole.copy()
        own.update(band.to_bytes(4, "little"))
        out.append((band, int.from_bytes(own.digest()[:8], "little", signed=True)))
    return out


def candidate_links(texts: DataFrame, words: int, percent: int, shards: int) -> DataFrame:
    """Links ``a``, ``b`` that join the keys of all sets in ``text`` that share a signature with near sketches.

    Each task keeps one set per signature and sketch and links the others with
    it, so copies do not add to the shuffle. Signatures are shuffled packed, by
    one of ``shards`` by their hash, as four bytes beside the four of the sketch.
    """
    upper = np.uint64(32)

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, sketches, owners, size = [], [], [], 0

        def packed() -> Iterator[pd.DataFrame]:
            keys, ids = np.concatenate(held), np.concatenate(owners)
            marks = np.concatenate(sketches)
            kept, links = _same(keys ^ mix(marks), ids)
            keys, ids, marks = keys[kept], ids[kept], marks[kept]
            shard = (keys % np.uint64(shards)).astype(np.int64)
            order = np.lexsort((ids, shard))  # a set's number repeats side by side, which compresses
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            keys = (keys >> upper << upper | marks)[order]
            rows = [(s, keys[low:high].tobytes(), ids[order[low:high]].tobytes())
                    for s, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])) if high > low]
            if len(links):
                rows.append((int(links[0, 0]) % shards, b"", links.tobytes()))
            yield pd.DataFrame(rows, columns=["shard", "keys", "ids"])

        for frame in frames:
            for text in frame.text:
                found = shingles(text, words)
                for band, key in set_keys(found, percent):
                    signed, marks = signatures(found, percent, band)
                    held.append(signed)
                    sketches.append(marks)
                    owners.append(np.full(len(signed), key, np.int64))
                    size += len(signed)
                if size > HELD:
                    yield from packed()
                    held, sketches, owners, size = [], [], [], 0
        if size:
            yield from packed()

    def meet(frame: pd.DataFrame) -> pd.DataFrame:
        signed = frame["keys"].str.len() > 0
        links = [np.frombuffer(x, np.int64).reshape(-1, 2) for x in frame.ids[~signed]]
        keys = np.frombuffer(b"".join(frame["keys"][signed]), np.uint64)
        ids = np.frombuffer(b"".join(frame.ids[signed]), np.int64)
        kept, same = _same(keys, ids)
        keys, ids = keys[kept], ids[kept]
        links += [same, sketch_links(keys >> upper, keys & np.uint64(2**32 - 1), ids)]
        out = pd.DataFrame(np.concatenate(links), columns=["a", "b"])
        return out[out.a != out.b].drop_duplicates()

    packed = texts.select("text").mapInPandas(sign, "shard int, keys binary, ids binary")
    return packed.repartition(shards, "shard").groupBy("shard").applyInPandas(meet, "a long, b long")


def similar_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the sets connected by pairs of ``percent`` similarity, each to the one it was found from.

    A search from each set visits those that are similar and not yet reached,
    so a large group of copies is compared with few of its members.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ids, sizes = ids[order], sizes[order]
    _, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    flat = flat.astype(np.int32)
    cuts = np.append(0, np.cumsum(sizes))
    own = [flat[low:high] for low, high in zip(cuts[:-1], cuts[1:])]
    marked = np.zeros(flat.max() + 1, np.int32)
    rest, links = np.arange(len(ids)), []
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        flat = np.concatenate([own[i] for i in rest])
        while queue and len(rest):
            now = queue.pop()
            low, high = np.searchsorted(sizes[rest], [-(-sizes[now] * percent // 100), sizes[now] * 100 // percent + 1])
            if low == high:
                continue
            begins = np.append(0, np.cumsum(sizes[rest]))
            marked[own[now]] = 1
            shared = np.add.reduceat(marked[flat[begins[low]:begins[high]]], begins[low:high] - begins[low])
            marked[own[now]] = 0
            near = low + np.flatnonzero(100 * shared >= percent * (sizes[rest[low:high]] + sizes[now] - shared))
            if len(near):
                queue += rest[near].tolist()
                links += [(ids[i], ids[now]) for i in rest[near]]
                left = np.ones(len(rest), bool)
                left[near] = False
                flat, rest = flat[np.repeat(left, sizes[rest])], rest[left]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _stored(found: np.ndarray) -> bytes:
    """Six bytes of each shingle's hash, enough to tell the shingles of two texts apart."""
    return found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _restored(stored: bytes) -> np.ndarray:
    out = np.zeros((len(stored) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(stored, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def verified_links(texts: DataFrame, asked: DataFrame, words: int, percent: int, bins: int) -> DataFrame:
    """Links ``a``, ``b`` that join the truly similar ``texts`` (``id``, ``text``) of each cluster.

    ``asked`` has ``id``, ``cluster`` and ``n``, the size of the text's set.
    Small clusters share ``bins``. A cluster with more shingles than a task should
    hold is dealt to blocks, and every two blocks meet in a task.
    """
    blocks = asked.groupBy("cluster").agg(
        F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"),
        F.count(F.lit(1)).alias("texts")).where("texts > 1")
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(
        F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")))
    dealt = (
        asked.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .groupBy("id").agg(F.collect_list(F.struct(task.alias("task"), "cluster")).alias("tasks"))
    )

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [_stored(shingles(t, words)) for t in frame.text]
            yield pd.DataFrame({"id": frame.id, "tasks": frame.tasks, "found": found})

    sets = texts.join(dealt.hint("shuffle_hash"), "id").mapInPandas(
        cut, "id long, tasks array<struct<task:long,cluster:long>>, found binary")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})]
        for _, part in frame.groupby("cluster"):
            if len(part) > 1:
                found = [_restored(x) for x in part.found]
                out.append(pd.DataFrame(dict(zip("ab", similar_links(part.id.to_numpy(), found, percent)))))
        return pd.concat(out)

    return sets.select("id", "found", F.inline("tasks")).groupBy("task").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar sets of word n-grams.

    Two documents link when the intersection of their sets of ``words``-word
    shingles is ``percent`` of the union or more. Returns a row per document:
    ``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` (the
    smallest id that links reach, its own included).

    Equal sets are joined first, and one document stands for them. Documents
    that signatures and sketches connect within a size band are candidates, and the exact
    similarity is computed among the candidates' whole sets. All links between different texts count.

    A text of fewer words has one shingle, of all of them. Null texts and texts
    without words have none and link with nothing. Rows that repeat an id are
    one document in the links; each keeps its row. A row without an id links
    with nothing and has no component. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shingles(t, words) for t in frame.text]
            yield pd.DataFrame({"id": frame.id.astype("Int64"), "n": [len(s) for s in found],
                                "keys": [[key for _, key in set_keys(s, percent)] for s in found],
                                "digest": [hashlib.md5(s.tobytes()).digest() for s in found]})

    sets = checkpointed(texts.mapInPandas(measure, "id long, n long, keys array<long>, digest binary"))
    equal = sets.where("n > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("first"))
    equal = checkpointed(sets.where("n > 0 and id is not null").select("id", "n", "keys", "digest").join(equal, "digest")
                         .select("id", "n", "keys", "first"))
    named = texts.where("id is not null")
    parts = text_parts(named)
    clusters = components(candidate_links(named, words, percent, parts)).select(
        F.col("id").alias("key"), F.col("component").alias("cluster"))
    asked = (equal.where("id = first").select("id", "n", F.explode("keys").alias("key")).join(clusters, "key")
             .groupBy("id", "cluster").agg(F.max("n").alias("n")))
    links = verified_links(named, checkpointed(asked), words, percent, 4 * parts)
    groups = components(links.unionByName(equal.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    return sets.join(groups, "id", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))

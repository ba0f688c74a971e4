"""Best-fit packing: documents into full training sequences by a grouping genetic algorithm."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import checkpointed

#: How the vocabulary's byte pairs are kept apart before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Pieces that one island packs.
ISLAND_PIECES = 8192


def token_pieces(docs: DataFrame, vocabulary: str, most: int, end_id: int = 0) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of each document's tokens.

    ``vocabulary`` is the path of a byte-pair rank file, with the same vocabulary
    as a ``.json`` tokenizer beside it. The ranks encode several times faster, but
    not a million spaces in a row; such texts take the other way. A document
    (``doc_id``, ``text``) of more than ``most`` tokens, its end included, is cut so
    that all pieces but the first are full.
    """
    with open(f"{os.path.splitext(vocabulary)[0]}.json", encoding="utf-8") as lines:
        slower = lines.read()
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken
        from tokenizers import Tokenizer

        coder = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks,
                                  special_tokens={END_OF_TEXT: len(ranks)})

        def encode(text: str) -> list[int]:
            try:
                return coder.encode(text, allowed_special="all")
            except ValueError:  # its pattern runs out of stack
                return Tokenizer.from_str(slower).encode(text, add_special_tokens=False).ids

        for frame in frames:
            rows = []
            for doc_id, text in zip(frame.doc_id.astype("Int64"), frame.text):
                ids = np.array([*encode(text or ""), end_id], "<u4")
                cuts = [0, *range(len(ids) % most or most, len(ids), most), len(ids)] if len(ids) > most else [0, len(ids)]
                rows += [(doc_id, i, low, high - low, zlib.crc32(ids[low:high].tobytes()))
                         for i, (low, high) in enumerate(zip(cuts[:-1], cuts[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, items: np.ndarray, bins: np.ndarray, size: int) -> None:
    """Put ``items`` in their order each into the fullest bin that holds it, or a new one.

    ``bins`` has every item's bin, or -1, and is changed in place.
    """
    placed = bins >= 0
    used = np.bincount(bins[placed], lengths[placed]).astype(int) if placed.any() else np.zeros(0, int)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0
    for number in np.flatnonzero(used):
        with_room[size - used[number]].append(number)
        rooms |= 1 << int(size - used[number])
    new = len(used)
    for item, length in zip(items.tolist(), lengths[items].tolist()):
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, number, new = size, new, new + 1
        bins[item] = number
        with_room[room - length].append(number)
        rooms |= 1 << (room - length)


def fitness(lengths: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    """Fewer bins first, then bins as unequally filled as can be."""
    used = np.bincount(bins, lengths)
    return -int(np.count_nonzero(used)), float((used ** 2).sum())


def crossover(lengths: np.ndarray, one: np.ndarray, other: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """``one`` with some of the fullest bins of ``other`` in place of the bins that hold their items."""
    used = np.bincount(other, lengths)
    full = np.flatnonzero(used >= np.quantile(used[used > 0], 0.5))
    taken = np.isin(other, rng.choice(full, max(1, len(full) // 8), replace=False))
    child = one.copy()
    child[np.isin(one, one[taken])] = -1
    displaced = np.flatnonzero((child < 0) & ~taken)
    child[taken] = one.max() + 1 + other[taken]
    held = child >= 0
    child[held] = np.unique(child[held], return_inverse=True)[1]
    best_fit(lengths, displaced[np.argsort(-lengths[displaced], kind="stable")], child, size)
    return child


def evolve(lengths: np.ndarray, parents: list[np.ndarray], size: int, seed: int, rounds: int = 12) -> np.ndarray:
    """The best packing after some rounds; it starts with ``parents`` and with new best-fit packings."""
    rng = np.random.default_rng(seed)
    crowd = list(parents)
    while len(crowd) < 4:
        bins = np.full(len(lengths), -1)
        noise = rng.uniform(1 - 0.05 * len(crowd), 1, len(lengths))
        best_fit(lengths, np.argsort(-lengths * noise, kind="stable"), bins, size)
        crowd.append(bins)
    least = -(-int(lengths.sum()) // size)
    for _ in range(rounds):
        crowd.sort(key=lambda bins: fitness(lengths, bins), reverse=True)
        if -fitness(lengths, crowd[0])[0] <= least:
            break
        crowd[-1] = crossover(lengths, crowd[0], crowd[int(rng.integers(1, 3))], size, rng)
    return max(crowd, key=lambda bins: fitness(lengths, bins))


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
                   size: int = 2048, islands: int = 2, epochs: int = 2) -> DataFrame:
    """Every document's pieces with their places in sequences of at most ``size`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Only documents longer than a sequence are cut.

    Pieces are dealt to groups of bounded size. For each group, several islands
    breed packings in tasks of their own; after each epoch the best packing of
    an island also moves to the next one. The best of all islands is taken.

    A null or empty text is its end token. Repeated rows are packed each; a null
    id stays null. An empty table gives no rows. ``vocabulary`` is the path of a
    rank file, ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR`` by default.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = checkpointed(token_pieces(texts, vocabulary, size).withColumn("item", F.monotonically_increasing_id()))
    part = pieces.where(F.col("length") < size)
    groups = part.count() // ISLAND_PIECES + 1

    def breed(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["origin", "item"])
        first = frame[frame.origin == frame.origin.iloc[0]]
        parents = [f.bin.to_numpy() for _, f in frame.groupby("origin") if f.bin.iloc[0] >= 0]
        lengths = first.length.to_numpy()
        bins = evolve(lengths, parents, size, seed=int(key[0]) * 1000 + int(key[1]))
        return first.assign(bin=bins, n_bins=len(np.unique(bins)))[["group", "island", "item", "length", "bin", "n_bins"]]

    state = part.select(
        F.pmod(F.xxhash64("item"), F.lit(groups)).alias("group"), F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
        "item", "length", F.lit(-1).cast("long").alias("bin"), F.lit(0).alias("origin"))
    for epoch in range(epochs):
        if epoch:
            moved = state.withColumn("island", (F.col("island") + 1) % islands).withColumn("origin", F.lit(1))
            state = state.withColumn("origin", F.lit(0)).unionByName(moved).drop("n_bins")
        state = checkpointed(state.groupBy("group", "island").applyInPandas(
            breed, "group long, island int, item long, length long, bin long, n_bins long"))
    best = state.groupBy("group").agg(F.min(F.struct("n_bins", "island")).alias("best"))
    packed = state.join(best, "group").where("island = best.island").select(
        "item", (F.col("group") * 2 * ISLAND_PIECES * 1024 + F.col("bin")).alias("sequence_id"))
    full = pieces.where(F.col("length") == size).withColumn("sequence_id", -1 - F.col("item")).withColumn("offset", F.lit(0).cast("long"))
    before = F.expr("coalesce(sum(length) over (partition by sequence_id order by item "
                    "rows between unbounded preceding and 1 preceding), 0)")
    placed = part.join(packed, "item").withColumn("offset", before)
    return full.unionByName(placed).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

"""Repeated passages by prefix-free parsing.

Rolling-hash triggers cut texts into phrases. Every string of the wanted length
holds a trigger, so it is the end of a phrase and what the parse has after it.
Both are put in order, and the two orders together give that of the corpus,
where repeats are neighbours. Only triggers that stand at several places take
part, and each shard of the triggers is ordered by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import text_parts
from quarry.llm.hashing import byte_values, mix, powers

BASE = 0xD6E8FEB86659FD93
#: Bytes of a text that are parsed at once, and triggers that a task holds.
PART, HELD = 1 << 22, 1 << 20


def _slide(x: np.ndarray, width: int, op: np.ufunc, fill: int) -> np.ndarray:
    """``op`` over every ``width`` neighbours of ``x``."""
    n = len(x) - width + 1
    rows = np.append(x, np.full(-len(x) % width, fill, x.dtype)).reshape(-1, width)
    ahead = op.accumulate(rows, 1).ravel()
    behind = op.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return op(behind[:n], ahead[width - 1:width - 1 + n])


def triggers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``data`` begin, and the hash of the trigger there.

    A trigger is a string of a third of ``length`` whose rolling hash is the
    smallest in some string of ``length`` bytes. So each such string holds one,
    and equal strings hold equal triggers at the same places.
    """
    size = max(1, length // 3)
    places, hashes = [], []
    back = pow(BASE, -1, 1 << 64)
    for low in range(0, len(data) - length + 1, PART):
        part = data[low:low + PART + length - 1]
        sums = np.append(np.uint64(0), np.cumsum(byte_values()[part] * powers(BASE, len(part))))
        rolling = mix((sums[size:] - sums[:-size]) * powers(back, len(part) - size + 1))
        width = length - size + 1
        least = _slide(rolling, width, np.minimum, 2**64 - 1)
        edge = np.zeros(width - 1, np.uint64)
        found = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), width, np.maximum, 0) == rolling)
        places.append(low + found)
        hashes.append(rolling[found])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first]


def _bytes_of(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _by_shard(keys: np.ndarray, shards: int, *columns: np.ndarray) -> Iterator[tuple]:
    """For each shard of the keys, its number, keys and columns as bytes."""
    shard = (keys % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    for number in np.flatnonzero(np.diff(cuts)):
        some = order[cuts[number]:cuts[number + 1]]
        yield int(number), keys[some].tobytes(), *[c[some].tobytes() for c in columns]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys (numbers or rows of bytes) occur more than once, and which places are the first of theirs."""
    if keys.ndim > 1:
        order, common = in_order(keys)
        number = np.empty(len(keys), np.int64)
        number[order] = np.cumsum(common < keys.shape[1])
        keys = number
    _, first, number, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    lead = np.zeros(len(keys), bool)
    lead[first] = True
    return counts[number] > 1, lead


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def repeated_triggers(texts: DataFrame, length: int, shards: int) -> DataFrame:
    """``row`` and ``place`` of the triggers that stand at several places of the corpus.

    A task that sees a trigger twice knows the answer and passes it on once, so
    a frequent one has few entries in its shard. An entry whose place is
    negative stands for such triggers.
    """
    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def packed() -> pd.DataFrame:
            keys, rows, places = map(np.concatenate, zip(*held))
            twice, lead = _repeated(keys)
            out = [(s, b"", r, p) for s, _, r, p in _by_shard(mix(rows[twice].view(np.uint64)), shards, rows[twice], places[twice])]
            out += _by_shard(keys[lead], shards, rows[lead], np.where(twice, -1, places)[lead])
            return pd.DataFrame(out, columns=["shard", "keys", "rows", "places"])

        for frame in frames:
            for row, text in zip(frame.row, frame.text):
                places, keys = triggers(_bytes_of(text), length)
                held.append((keys, np.full(len(keys), row, np.int64), places))
                size += len(keys)
                if size > HELD:
                    yield packed()
                    held, size = [], 0
        if size:
            yield packed()

    def meet(frame: pd.DataFrame) -> pd.DataFrame:
        open_ = frame["keys"].str.len() > 0
        rows, places = _joined(frame.rows[~open_], np.int64), _joined(frame.places[~open_], np.int64)
        keys = _joined(frame["keys"][open_], np.uint64)
        asked = _joined(frame.places[open_], np.int64)
        found = _repeated(keys)[0] & (asked >= 0) if len(keys) else np.zeros(0, bool)
        return pd.DataFrame({"row": np.append(rows, _joined(frame.rows[open_], np.int64)[found]),
                             "place": np.append(places, asked[found])})

    return texts.select("row", "text").mapInPandas(parse, "shard int, keys binary, rows binary, places binary").repartition(
        shards, "shard").groupBy("shard").applyInPandas(meet, "row long, place long")


def in_order(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``strings`` in byte order, and how many first bytes each shares with the one before it."""
    order = np.argsort(np.ascontiguousarray(strings).view(f"V{strings.shape[1]}").ravel())
    common = np.zeros(len(order), np.int64)
    for low in range(1, len(order), 4096):
        differ = strings[order[low:low + 4096]] != strings[order[low - 1:low + 4095][:len(order) - low]]
        common[low:low + 4096] = np.where(differ.any(1), differ.argmax(1), strings.shape[1])
    return order, common


def shared_columns(around: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """First and last start (or -1) of the strings of ``length`` in each row of ``around`` that another row has too.

    Rows hold the bytes around a trigger, aligned at it, of which ``left`` before
    and ``right`` from it on are text. Two orders are made: of the phrases' ends
    before the trigger, read backwards (the dictionary), and of what follows from
    the trigger on (the parse). A string is an end of some length and the bytes
    that follow, so strings are equal where they have the same rank in both.
    Bytes are compared, not hashes.
    """
    before = around.shape[1] - length
    ends, ends_common = in_order(around[:, :before][:, ::-1]) if before else (np.arange(len(around)), np.zeros(len(around)))
    follow, follow_common = in_order(around[:, before:])
    bounds = np.full((len(around), 2), -1)
    rank = np.empty((2, len(around)), np.int64)
    for column in range(before + 1):
        rows = np.flatnonzero((left >= before - column) & (right >= length - before + column))
        rank[0, ends] = np.cumsum(ends_common < before - column)
        rank[1, follow] = np.cumsum(follow_common < length - before + column)
        both = rank[0, rows] * (len(around) + 1) + rank[1, rows]
        order = np.argsort(both)
        same = np.diff(both[order]) == 0
        found = rows[order[np.append(same, False)[:len(rows)] | np.append(False, same)[:len(rows)]]]
        bounds[found, 0] = np.where(bounds[found, 0] < 0, column, bounds[found, 0])
        bounds[found, 1] = column
    return bounds


def repeated_spans(asked: DataFrame, length: int, shards: int) -> DataFrame:
    """``row``, ``low`` and ``high`` of repeated passages around the ``places`` of repeated triggers in ``text``.

    All strings of ``length`` that hold one trigger overlap, so those repeated
    make one span. Like triggers, equal surroundings within a task are answered
    there and passed on once.
    """
    size = max(1, length // 3)
    before = length - size

    def surround(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0

        def packed() -> pd.DataFrame:
            keys, rows, places, left, right, around = map(np.concatenate, zip(*held))
            whole = np.hstack([around, np.stack([left, right], 1).astype(np.int64).view(np.uint8)])
            twice, lead = _repeated(whole)
            spans = np.stack([places - left, places + right], 1)
            out = [(s, b"", r, b"", b"", b"", p) for s, _, r, p in _by_shard(
                mix(rows[twice].view(np.uint64)), shards, rows[twice], spans[twice])]
            out += [(*x, b"") for x in _by_shard(keys[lead], shards, rows[lead], np.where(twice, -1, places)[lead],
                                                 np.stack([left, right], 1)[lead], around[lead])]
            return pd.DataFrame(out, columns=["shard", "keys", "rows", "places", "sides", "around", "spans"])

        for frame in frames:
            for row, text, found in zip(frame.row, frame.text, frame.places):
                data = np.concatenate([np.zeros(before, np.uint8), _bytes_of(text), np.zeros(length, np.uint8)])
                for low in range(0, len(found), 4096):
                    places = np.asarray(found[low:low + 4096], np.int64)
                    around = np.lib.stride_tricks.sliding_window_view(data, before + length)[places]
                    keys = (byte_values()[around[:, before:before + size]] * powers(BASE, size)).sum(1)
                    left = np.minimum(places, before)
                    right = np.minimum(len(data) - before - length - places, length)
                    held.append((mix(keys), np.full(len(places), row, np.int64), places, left, right, around))
                    n += len(places)
                    if n > HELD // 64:
                        yield packed()
                        held, n = [], 0
        if n:
            yield packed()

    def order(frame: pd.DataFrame) -> pd.DataFrame:
        open_ = frame["keys"].str.len() > 0
        out = [np.column_stack([_joined(frame.rows[~open_], np.int64), _joined(frame.spans[~open_], np.int64).reshape(-1, 2)])]
        some = frame[open_]
        keys, rows, places = _joined(some["keys"], np.uint64), _joined(some.rows, np.int64), _joined(some.places, np.int64)
        sides, around = _joined(some.sides, np.int64).reshape(-1, 2), _joined(some.around, np.uint8).reshape(-1, before + length)
        by_key = np.argsort(keys, kind="stable")
        ends = np.append(np.flatnonzero(np.diff(keys[by_key])) + 1, len(keys)) if len(keys) else []
        low = 0
        for end, following in zip(ends, [*ends[1:], None]):
            if following is not None and following - low <= HELD // 64:
                continue
            now, low = by_key[low:end], end
            bounds = shared_columns(around[now], sides[now, 0], sides[now, 1], length)
            hit = (bounds[:, 0] >= 0) & (places[now] >= 0)
            begins = places[now][hit] - before
            out.append(np.column_stack([rows[now][hit], begins + bounds[hit, 0], begins + bounds[hit, 1] + length]))
        return pd.DataFrame(np.concatenate(out), columns=["row", "low", "high"])

    return asked.mapInPandas(
        surround, "shard int, keys binary, rows binary, places binary, sides binary, around binary, spans binary",
    ).repartition(shards, "shard").groupBy("shard").applyInPandas(order, "row long, low long, high long")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Texts without the bytes of any ``length``-byte string that also starts elsewhere in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept`` (the bytes that stay) and ``kept_sha256``. Strings do not cross
    texts, may overlap and are judged on the texts as given, so all copies of a
    passage go.

    Null texts are empty; texts shorter than ``length`` stay whole. Repeated
    rows are copies of each other. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    shards = text_parts(texts)
    places = repeated_triggers(texts, length, shards).groupBy("row").agg(F.collect_list("place").alias("places"))
    asked = texts.join(places.hint("shuffle_hash"), "row").select("doc_id", "row", "text", F.array_distinct("places").alias("places"))
    spans = repeated_spans(asked, length, shards).groupBy("row").agg(
        F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs"))

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, lows, highs in zip(frame.text, frame.lows, frame.highs):
                data = _bytes_of(text)
                steps = np.zeros(len(data) + 1, np.int64)
                if lows is not None:
                    np.add.at(steps, lows, 1)
                    np.add.at(steps, highs, -1)
                gone = np.cumsum(steps)[:-1] > 0
                kept = data[~gone].tobytes()
                rows.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)),
                             kept, hashlib.sha256(kept).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])
            yield pd.concat([frame[["doc_id"]].reset_index(drop=True), out], axis=1)

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(spans.hint("shuffle_hash"), "row", "left").select("doc_id", "row", "text", "lows", "highs").mapInPandas(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")

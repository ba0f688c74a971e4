"""Hashes of bytes, words and word sequences, computed for whole arrays at once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes of a text that are split into words at once.
_PART = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them; reversible."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def byte_values(seed: int = 0) -> np.ndarray:
    """A random 64-bit number for each byte."""
    return mix((np.arange(256, dtype=np.uint64) + np.uint64(256 * seed + 1)) * _ODD)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _parts(data: bytes) -> Iterator[bytes]:
    """``data`` cut at white space into parts of about a million bytes."""
    low = 0
    while low < len(data):
        cut = _SPACE.search(data, low + _PART)
        high = cut.start() if cut else len(data)
        yield data[low:high]
        low = high


def word_hashes(text: str) -> np.ndarray:
    """A hash of each run without ASCII white space, A-Z lower-cased."""
    out = []
    for part in _parts(text.encode("utf-8", "surrogatepass")):
        raw = np.frombuffer(part, np.uint8)
        filled = (raw != 32) & ((raw < 9) | (raw > 13))
        starts = np.flatnonzero(filled & ~np.append(False, filled[:-1]))
        if not len(starts):
            continue
        letters = raw[filled]
        letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
        begins = np.append(0, np.cumsum(filled))[starts]
        lengths = np.diff(np.append(begins, len(letters)))
        place = np.arange(len(letters)) - np.repeat(begins, lengths)
        values = byte_values()[letters] * powers(0xD6E8FEB86659FD93, int(lengths.max()))[place]
        out.append(mix(np.add.reduceat(values, begins) + lengths.astype(np.uint64)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of ``words`` consecutive words; of all words where there are fewer."""
    found = word_hashes(text or "")
    if not len(found):
        return found
    n = min(words, len(found))
    out = np.full(len(found) - n + 1, n, np.uint64)
    for i in range(n):
        out = mix(out * _ODD + found[i:len(found) - n + 1 + i])
    return np.unique(out)

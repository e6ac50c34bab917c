"""Split a whole Arrow batch of texts into hashed words at once.

Python loops over words are the slow part of text jobs. These helpers look at the UTF-8
bytes of all texts of a batch together and return flat numpy arrays with one entry per
word, plus the position at which each text's words begin.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Bytes hashed at a time; one longer word is hashed alone. Every Python task keeps two tables of so many numbers.
_CHUNK = 1 << 18
#: Bytes whose positions are all hashed at once, at least.
_ROLLED = 1 << 21

#: Separators of plain words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (one more entry marks
    the end). A null text has no bytes."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    at = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    if not len(column) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[at[0]:at[-1]]
    return data, at.astype(np.int64) - at[0]


@dataclass
class Words:
    """The words of a batch: byte range and hash of each, and ``first[d]`` = index of text d's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def split_words(data: np.ndarray, texts: np.ndarray, separators: np.ndarray = SPACES,
                fold: np.ndarray | None = None) -> Words:
    """Words are the longest runs of bytes that aren't ``separators``; none spans two texts.
    ``fold`` maps each byte before hashing, for instance to lower case."""
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = texts[(texts > 0) & (texts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(start, end, hash_ranges(data, start, end, fold), np.searchsorted(start, texts))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """A hash of the bytes of each range; the ranges are in order and don't overlap."""
    codes = _byte_codes() if fold is None else _byte_codes()[fold]
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + _CHUNK, "right")))
        low, high = start[i], end[j - 1]
        up, down = _powers(max(_CHUNK, int(high - low)))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up[:high - low], out=sums[1:])
        s, e = start[i:j] - low, end[i:j] - low
        out[i:j] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return out


def rolling_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` bytes that begin at each position."""
    up, down = _powers(max(_ROLLED, len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * up[:len(data)], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * down[:len(data) - n + 1])


def shingle_sets(words: Words, n: int = 5) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``n``-word shingles. A text with fewer
    words has its whole word sequence as its only shingle; one without words has none."""
    h = words.hash
    rolled = np.zeros(max(0, len(h) - n + 1), np.uint64)
    for k in range(n):
        rolled = rolled * _BASE + h[k:len(h) - n + 1 + k]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= n:
            sets.append(np.unique(rolled[a:b - n + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mix((whole + h[k:k + 1]) * _BASE)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def slices(texts: np.ndarray, most: int = 1 << 20):
    """Ranges (i, j) of texts with about ``most`` bytes together, so that a batch's work arrays
    stay small. A longer text has a range of its own."""
    i = 0
    while i < len(texts) - 1:
        j = max(i + 1, int(np.searchsorted(texts, texts[i] + most, "right")) - 1)
        yield i, j
        i = j


def characters(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 bytes, and the places ``at`` counted in characters."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.int32)
    return points, np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]


def spans(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``start`` on, ``count`` of them, all in one row."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())

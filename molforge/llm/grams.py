"""Character n-grams of a whole batch of texts as flat numpy arrays."""

from __future__ import annotations

import numpy as np

from molforge.llm.words import LOWER

#: Letters for n-grams: a-z and every byte of a character beyond ASCII. All else counts as one space.
_LETTERS = np.where((np.arange(256) >= 0x80) | ((LOWER >= ord("a")) & (LOWER <= ord("z"))), LOWER, ord(" ")).astype(np.uint8)


def letters(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z lower-cased and everything that's no letter turned into a space."""
    return _LETTERS[data]


def byte_grams(codes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` bytes (8 at most) that begin at each position, as one whole number."""
    grams = codes[:max(0, len(codes) - n + 1)].astype(np.uint64)
    for k in range(1, n):
        grams <<= np.uint64(8)
        grams |= codes[k:len(codes) - n + 1 + k]
    return grams


def bucket(grams: np.ndarray, bits: int) -> np.ndarray:
    """Hash whole numbers to ``bits`` bits."""
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)

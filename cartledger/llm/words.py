"""Words of a text and hashes of word sequences, vectorised per document."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest, xxh64_intdigest

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Runs of anything but space, tab, line feed, vertical tab, form feed and return.

    ``lower`` turns A-Z into a-z and leaves other letters alone.
    """
    data = (text or "").encode("utf-8")
    return (data.lower() if lower else data).split()


def word_hashes(words: list[bytes], second: bool = False) -> np.ndarray:
    hashed = xxh64_intdigest if second else xxh3_64_intdigest
    return np.fromiter(map(hashed, words), dtype=np.uint64, count=len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words; none if there are fewer words."""
    if len(hashes) < size:
        return np.empty(0, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum(hashes * _powers(BASE, len(hashes)), dtype=np.uint64)])
    # Divide by the power of the window's first word: equal windows hash alike anywhere.
    return mixed((sums[size:] - sums[:-size]) * _powers(INVERSE, len(hashes) - size + 1))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)

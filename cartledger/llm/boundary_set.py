"""A compressed set of positions in a text that finds its k-th member fast.

Positions are split by their high 16 bits into containers: a sorted array, a bitmap or a
list of runs, whichever is smallest. Running counts tell which container holds the k-th
position, and the container finds it inside.
"""

from __future__ import annotations

import numpy as np

CONTAINER_BITS = 16
BITMAP_BYTES = (1 << CONTAINER_BITS) // 8


class _Array:
    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.low[rank])


class _Bitmap:
    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << CONTAINER_BITS, dtype=np.uint8)
        bits[low] = 1
        self.bits = np.packbits(bits)
        self.counts = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)

    def select(self, rank: int) -> int:
        byte = int(np.searchsorted(self.counts, rank, "right"))
        before = int(self.counts[byte - 1]) if byte else 0
        return byte * 8 + int(np.flatnonzero(np.unpackbits(self.bits[byte:byte + 1]))[rank - before])


class _Runs:
    def __init__(self, low: np.ndarray, firsts: np.ndarray):
        self.starts = low[firsts].astype(np.uint16)
        self.before = firsts  # members in earlier runs

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


class BoundarySet:
    """Positions, given in rising order without repeats."""

    def __init__(self, positions: np.ndarray):
        high = positions >> CONTAINER_BITS
        cuts = np.flatnonzero(np.diff(high)) + 1
        self.containers = [(int(part[0] >> CONTAINER_BITS), self._container(part & 0xFFFF))
                           for part in np.split(positions, cuts) if len(part)]
        # Members up to the end of each container.
        self.counts = np.append(cuts, len(positions))

    @staticmethod
    def _container(low: np.ndarray) -> _Array | _Bitmap | _Runs:
        firsts = np.append(0, np.flatnonzero(np.diff(low) != 1) + 1)
        size = {_Runs: 4 * len(firsts), _Array: 2 * len(low), _Bitmap: BITMAP_BYTES}
        kind = min(size, key=size.get)
        return kind(low, firsts) if kind is _Runs else kind(low)

    def __len__(self) -> int:
        return int(self.counts[-1])

    def select(self, rank: int) -> int:
        """The position with ``rank`` smaller ones in the set."""
        if not 0 <= rank < len(self):
            raise IndexError(rank)
        place = int(np.searchsorted(self.counts, rank, "right"))
        high, container = self.containers[place]
        before = int(self.counts[place - 1]) if place else 0
        return (high << CONTAINER_BITS) + container.select(rank - before)

"""Hashes of any substring of a long byte string, from one pass over it."""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 5
_BYTES = np.random.default_rng(20240229).integers(0, 1 << 64, 256, np.uint64)


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base and of its inverse modulo 2**64."""
    return tuple(
        np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]), dtype=np.uint64)
        for b in (_BASE % (1 << 64), pow(_BASE, -1, 1 << 64))
    )


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RollingHashes:
    """64-bit hashes of substrings of ``data``; equal bytes, equal hashes."""

    def __init__(self, data: np.ndarray):
        self._up, down = (p[: len(data) + 1] for p in _powers(1 << max(10, len(data).bit_length())))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * down[:-1], out=self._sums[1:])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all substrings of ``length`` bytes, by start."""
        return mixed((self._sums[length:] - self._sums[:-length]) * self._up[:-length])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from ``starts`` to ``ends``."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._up[starts])

"""Token ids of Arrow text columns, each distinct piece encoded once.

Natural text repeats its words, so a batch is cut at blanks with Arrow, its
distinct pieces are encoded (and remembered by the worker), and the ids of
the whole batch are put together with NumPy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED = 200_000
"""Strings that a worker remembers of one kind before it starts afresh."""
LONGEST = 64
"""Characters of the longest string that is remembered."""
BATCH_BYTES = 2_000_000
PART_BYTES = 250_000
"""Text that is turned into arrays of a number or more for each byte at once.
They take up to 100 times as much, and Python workers keep the memory while
later jobs run."""


class Remembered(dict):
    """Values by string, each made by ``make`` when first asked for; at most
    ``most`` are kept."""

    def __init__(self, make: Callable[[str], bytes], most: int = REMEMBERED):
        super().__init__()
        self._make = make
        self._most = most

    def __missing__(self, key: str) -> bytes:
        value = self._make(key)
        if len(key) <= LONGEST:
            if len(self) >= self._most:
                self.clear()
            self[key] = value
        return value

    def ids(self, strings: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The values of all ``strings`` as unsigned 32-bit ids, joined, and
        how many each has."""
        found = list(map(self.__getitem__, strings))
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), "<u4"), lengths


def gathered(ids: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``ids`` (of ``lengths`` each) in the given ``order``, joined,
    and the length of each."""
    starts = np.cumsum(lengths) - lengths
    taken = lengths[order]
    ends = np.cumsum(taken)
    total = int(ends[-1]) if len(ends) else 0
    at = np.arange(total) + np.repeat(starts[order] - (ends - taken), taken)
    return ids[at], taken


def small_batches(batches: Iterable[pa.RecordBatch], column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches where the text of ``column`` passes ``most`` bytes; one
    longer text stays whole in a batch of its own."""
    for batch in batches:
        texts = batch.column(column)
        if not len(texts):
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
        group = np.cumsum(sizes) // most
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def pieces(texts: pa.Array, mark: str) -> tuple[pa.Array, np.ndarray]:
    """All texts cut at ``mark``: the pieces, and where each text's begin."""
    cut = pc.split_pattern(texts.cast(pa.large_string()), mark)
    return cut.flatten(), np.asarray(cut.offsets).astype(np.int64) - cut.offsets[0].as_py()

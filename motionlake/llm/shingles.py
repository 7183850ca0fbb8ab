"""Sets of word shingles as 64-bit hashes, computed for a whole batch of texts with numpy.

Words are runs of characters other than ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 20  # bytes hashed at once


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


VALUES = _byte_values()
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number modulo 2**64 and their inverses."""
    steps = np.full(n, BASE, dtype=np.uint64), np.full(n, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    for step in steps:
        step[0] = 1
    return np.multiply.accumulate(steps[0]), np.multiply.accumulate(steps[1])


UP, DOWN = _powers(BLOCK + 1)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of every word, from running sums over blocks of whole words."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, first + BLOCK, side="right")))
        size = int(ends[upto - 1] - first)
        up, down = (UP, DOWN) if size <= BLOCK else _powers(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(VALUES[data[first:first + size]] * up[:size], out=sums[1:])
        a, b = starts[at:upto] - first, ends[at:upto] - first
        hashes[at:upto] = mixed((sums[b] - sums[a]) * down[a])
        at = upto
    return hashes


class Words:
    """The words of a batch of texts: their hashes, and where they and the texts begin and end.

    Word i is ``data[starts[i]:ends[i]]``; text k has the words ``firsts[k]`` to ``firsts[k + 1]``.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.string()).fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        content = texts.buffers()[2]
        data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
        self.data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
        inside = ~SPACE[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = bounds[:-1][bounds[:-1] < len(inside)]
        begins[edges] = inside[edges]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        last = bounds[1:][bounds[1:] > 0] - 1
        stops[last] = inside[last]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.hashes = _word_hashes(self.data, self.starts, self.ends)
        self.firsts = np.searchsorted(self.starts, bounds)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``words`` words.

    A text with fewer words has its whole sequence as one; null or no words give an empty set.
    """
    found = Words(texts)
    hashes, firsts = found.hashes, found.firsts
    chained = hashes[:max(0, len(hashes) - words + 1)]
    for k in range(1, words):
        chained = mixed(chained * np.uint64(BASE) + hashes[k:k + len(chained)])
    for first, upto in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if upto - first >= words:
            own = np.sort(chained[first:upto - words + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        elif upto > first:
            whole = hashes[first:first + 1]
            for k in range(first + 1, upto):
                whole = mixed(whole * np.uint64(BASE) + hashes[k:k + 1])
            yield mixed(whole + np.uint64(upto - first))
        else:
            yield np.zeros(0, np.uint64)

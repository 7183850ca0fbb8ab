"""Adaptive context-mixing range coder for 16-bit token ids.

Ids are coded in blocks that start from the same fresh state, so each can be read alone. Three
models predict the next id: the id that last followed the two ids before (order 2), the one that
last followed the id before (order 1), and how often each id has occurred in the block (order 0).
Their shares of the range are mixed by how often each was right lately at its present confidence.
An id new to its block is written as 16 plain bits. The mix drives a carryless range coder.

A block is a grid: 64 rows of up to 1024 successive ids. Step t codes the t-th id of every row of
every block at hand with numpy; rows of a block share what they learn. All arithmetic is on
integers, so every machine reads what another one wrote.
"""

from __future__ import annotations

import numpy as np

ROWS, COLUMNS = 64, 1024
BLOCK_IDS = ROWS * COLUMNS
#: Blocks coded side by side: bounds the memory to about 60 MB.
SIDE_BY_SIDE = 64
CONTEXTS = 1 << 13
#: Shares of the range are multiples of 1 / 2**SHARE_BITS.
SHARE_BITS = 12
ORDER_2, ORDER_1, ORDER_0, NEW = range(4)
MASK, WORD = np.uint64(0xFFFFFFFF), np.uint64(32)


class _Model:
    """What the blocks have learnt. ``history`` gets each step's ids, by block and row."""

    def __init__(self, blocks: int):
        self.blocks = blocks
        self.block = np.repeat(np.arange(blocks), ROWS)
        self.after = [np.zeros(blocks * CONTEXTS, np.int32) for _ in range(2)]  # confidence and id
        self.one = self.two = np.zeros(blocks * ROWS, np.int64)
        self.outcomes = np.tile(np.array([2, 2, 2, 10]), (blocks * 16, 1)).astype(np.int64)
        self.history = np.zeros((COLUMNS, blocks * ROWS), np.uint16)
        self.step = self.bits = 0
        self.below = np.zeros((blocks, 65537), np.int32)
        self.base = self.block * 65537
        self.sorted = np.zeros(blocks, np.uint16)

    def predict(self) -> None:
        """The predicted ids and the bounds of the four shares, for every row."""
        if self.step and not self.step & (self.step - 1):  # at steps 1, 2, 4, ...: order 0 afresh
            seen = self.history[:self.step].reshape(self.step, self.blocks, ROWS).transpose(1, 0, 2).reshape(self.blocks, -1)
            for k, ids in enumerate(seen):
                np.cumsum(np.bincount(ids, minlength=65536).astype(np.int32), dtype=np.int32, out=self.below[k, 1:])
            self.sorted = np.sort(seen, axis=1).ravel()
            self.bits = seen.shape[1].bit_length() - 1
        at = self.block * CONTEXTS
        self.at = at + ((self.one * 2 + self.one // 4096) & (CONTEXTS - 1)), at + (((self.one * 40503 + self.two * 30011) >> 3) & (CONTEXTS - 1))
        self.told = [table.take(at) for table, at in zip(self.after, self.at)]
        if not self.step % 4:
            share = self.outcomes * ((1 << SHARE_BITS) - 4) // self.outcomes.sum(1)[:, None] + 1
            self.bound = np.zeros((self.blocks * 16, 5), np.int64)
            np.cumsum(share, axis=1, out=self.bound[:, 1:])
            self.bound[:, 4] = 1 << SHARE_BITS
            self.outcomes -= self.outcomes >> 5
        self.gate = self.block * 16 + (self.told[1] >> 16) * 4 + (self.told[0] >> 16)

    def counted(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the history that order 0 knows: how many ids are smaller, and how many are equal."""
        at, below = self.base + ids, self.below.ravel()
        under = below.take(at)
        return under, below.take(at + 1) - under

    def share(self, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, bound = self.gate * 5 + kind, self.bound.ravel()
        start = bound.take(at)
        return start, bound.take(at + 1) - start

    def learn(self, ids: np.ndarray, kind: np.ndarray) -> None:
        for table, at, told in zip(self.after, self.at, self.told):
            sure = told >> 16
            right = (told & 0xFFFF) == ids
            # A right guess gains confidence, a wrong one loses it and is replaced at none.
            table[at] = np.where(right, told + ((sure < 3) << 16), np.where(sure > 0, told - 65536, ids))
        self.outcomes += np.bincount(self.gate * 4 + kind, minlength=self.outcomes.size).reshape(-1, 4) * 8
        self.history[self.step] = ids
        self.two, self.one = self.one, ids
        self.step += 1


def _narrow(low: np.ndarray, span: np.ndarray, start: np.ndarray, width: np.ndarray, bits: int | np.ndarray) -> None:
    """Keep the part [start, start + width) / 2**bits of each range."""
    span >>= np.asarray(bits).astype(np.uint64)
    low += span * start.astype(np.uint64)
    span *= width.astype(np.uint64)


def _renew(low: np.ndarray, span: np.ndarray, small: np.ndarray) -> None:
    """Shift out the top words of the rows ``small``; a span across a word border is cut there."""
    a, b = low[small], span[small]
    crosses = ((a ^ (a + b - np.uint64(1))) >> WORD) != 0
    low[small] = a << WORD
    span[small] = np.where(crosses, np.uint64(1 << 32) - (a & MASK), b) << WORD


def encode(ids: np.ndarray) -> list[bytes]:
    """Code ids (0 to 65535) in blocks of ``BLOCK_IDS``, the last one shorter."""
    coded = []
    full = len(ids) // BLOCK_IDS
    for first in range(0, full, SIDE_BY_SIDE):
        last = min(full, first + SIDE_BY_SIDE)
        coded += _encode(ids[first * BLOCK_IDS:last * BLOCK_IDS].reshape(last - first, ROWS, COLUMNS))
    if rest := len(ids) - full * BLOCK_IDS:
        columns = -(-rest // ROWS)
        padded = np.append(ids[full * BLOCK_IDS:], np.zeros(columns * ROWS - rest, ids.dtype))
        coded += _encode(padded.reshape(1, ROWS, columns))
    return coded


def _encode(grid: np.ndarray) -> list[bytes]:
    blocks, _, steps = grid.shape
    by_step = np.ascontiguousarray(grid.reshape(-1, steps).T).astype(np.int64)
    model, rows = _Model(blocks), blocks * ROWS
    low, span = np.zeros(rows, np.uint64), np.full(rows, (1 << 64) - 1, np.uint64)
    out_row, out_word = [], []
    for ids in by_step:
        model.predict()
        under, often = model.counted(ids)
        kind = np.where(often > 0, ORDER_0, NEW)
        kind[(model.told[0] & 0xFFFF) == ids] = ORDER_1
        kind[(model.told[1] & 0xFFFF) == ids] = ORDER_2
        _narrow(low, span, *model.share(kind), SHARE_BITS)
        counted, new = kind == ORDER_0, kind == NEW
        _narrow(low, span, np.where(counted, under, ids * new), np.where(counted, often, 1), counted * model.bits + new * 16)
        small = np.flatnonzero(span <= MASK)
        if small.size:
            out_row.append(small)
            out_word.append((low[small] >> WORD).astype("<u4"))
            _renew(low, span, small)
        model.learn(ids, kind)
    for word in (low >> WORD, low & MASK):
        out_row.append(np.arange(rows))
        out_word.append(word.astype("<u4"))
    row = np.concatenate(out_row)
    words = np.concatenate(out_word)[np.argsort(row, kind="stable")]
    sizes = np.bincount(row, minlength=rows).reshape(blocks, ROWS)
    ends = np.cumsum(sizes.sum(1))
    return [size.astype("<u2").tobytes() + words[end - size.sum():end].tobytes() for size, end in zip(sizes, ends)]


def decode(coded: list[bytes], n_ids: int) -> np.ndarray:
    """The ``n_ids`` ids that ``encode`` was given."""
    full, rest = divmod(n_ids, BLOCK_IDS)
    parts = [_decode(coded[at:min(full, at + SIDE_BY_SIDE)], COLUMNS) for at in range(0, full, SIDE_BY_SIDE)]
    if rest:
        parts.append(_decode(coded[full:], -(-rest // ROWS))[:rest])
    return np.concatenate(parts) if parts else np.zeros(0, np.uint16)


def _decode(coded: list[bytes], steps: int) -> np.ndarray:
    blocks = len(coded)
    model, rows = _Model(blocks), blocks * ROWS
    sizes = np.concatenate([np.frombuffer(c, "<u2", ROWS) for c in coded]).astype(np.int64)
    words = np.frombuffer(b"".join(c[2 * ROWS:] for c in coded) + bytes(8), "<u4").astype(np.uint64)
    at = np.cumsum(sizes) - sizes
    code = (words[at] << WORD) | words[at + 1]
    at += 2
    low, span = np.zeros(rows, np.uint64), np.full(rows, (1 << 64) - 1, np.uint64)
    for _ in range(steps):
        model.predict()
        share = np.minimum((code - low) // (span >> np.uint64(SHARE_BITS)), np.uint64((1 << SHARE_BITS) - 1)).astype(np.int64)
        gate, bound = model.gate * 5, model.bound.ravel()
        kind = (share >= bound.take(gate + 1)).astype(np.int64) + (share >= bound.take(gate + 2)) + (share >= bound.take(gate + 3))
        _narrow(low, span, *model.share(kind), SHARE_BITS)
        counted, new = kind == ORDER_0, kind == NEW
        bits = counted * model.bits + new * 16
        place = np.minimum((code - low) // (span >> bits.astype(np.uint64)), (np.uint64(1) << bits.astype(np.uint64)) - np.uint64(1)).astype(np.int64)
        ids = np.where(new, place, np.where(kind == ORDER_1, model.told[0], model.told[1]) & 0xFFFF)
        ids = np.where(counted, model.sorted.take((model.block << model.bits) + place * counted), ids).astype(np.int64)
        under, often = model.counted(ids)
        _narrow(low, span, np.where(counted, under, ids * new), np.where(counted, often, 1), bits)
        small = np.flatnonzero(span <= MASK)
        if small.size:
            _renew(low, span, small)
            code[small] = (code[small] << WORD) | words[at[small]]
            at[small] += 1
        model.learn(ids, kind)
    return np.ascontiguousarray(model.history[:steps].T).ravel()

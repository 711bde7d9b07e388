"""Simple-8b packing of token ids into 64-bit words.

Each word holds a 4-bit selector in its top bits and as many ids as the widest
of them allows: ``_SLOTS`` pairs the number of ids with their width.  An id
wider than 60 bits is an escape: a word with selector 0, then the id as it is.
Ids are cut into blocks that start at a word of their own; the word offset of
each block lets a reader unpack all blocks at once, or only the one it needs.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 512

# (ids in a word, bits of each), for selectors 1 to 14.
_SLOTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
_ESCAPE = 0


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that hold ``ids`` (unsigned 64-bit), and the word offset of each block."""
    n = len(ids)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ids = ids.astype(np.uint64, copy=False)
    narrowest = _narrowest_slot(ids)
    widest, taken = narrowest.copy(), np.ones(n, np.uint8)
    selector = np.where(narrowest < len(_SLOTS), np.uint8(len(_SLOTS)), np.uint8(_ESCAPE))
    reach = 1
    for k in range(len(_SLOTS) - 2, -1, -1):
        count = _SLOTS[k][0]
        for reach in range(reach + 1, min(count, n) + 1):
            np.maximum(widest[: n - reach + 1], narrowest[reach - 1 :], out=widest[: n - reach + 1])
            widest[n - reach + 1 :] = len(_SLOTS)
        fits = widest <= k
        if count > n or not fits.any():
            break
        np.copyto(taken, count, where=fits)
        np.copyto(selector, k + 1, where=fits)
    # Walk from word to word through all blocks at once; none reaches over a block's end.
    is_start, ends = np.zeros(n, bool), np.minimum(np.arange(BLOCK_IDS, n + BLOCK_IDS, BLOCK_IDS), n)
    position = np.arange(0, n, BLOCK_IDS)
    while len(position):
        is_start[position] = True
        position = position + taken[position]
        inside = position < ends
        if not inside.all():
            position, ends = position[inside], ends[inside]
    starts = np.flatnonzero(is_start)
    chosen = selector[starts]
    escapes = chosen == _ESCAPE
    at = np.arange(len(starts)) + np.cumsum(escapes) - escapes
    words = np.zeros(len(starts) + int(escapes.sum()), np.uint64)
    words[at[escapes] + 1] = ids[starts[escapes]]
    padded = np.concatenate([ids, np.zeros(_SLOTS[0][0], np.uint64)])
    ends = np.minimum((starts // BLOCK_IDS + 1) * BLOCK_IDS, n)
    for k, (count, bits) in enumerate(_SLOTS):
        mine = np.flatnonzero(chosen == k + 1)
        if len(mine):
            first, packed = starts[mine], np.full(len(mine), (k + 1) << 60, np.uint64)
            room = ends[mine] - first
            for j in range(count):
                value = padded[first + j]
                if (room <= j).any():
                    value[room <= j] = 0
                packed |= value << np.uint64(bits * j)
            words[at[mine]] = packed
    blocks = np.searchsorted(starts, np.arange(0, n, BLOCK_IDS))
    return words, at[blocks].astype(np.int64)


def _narrowest_slot(ids: np.ndarray) -> np.ndarray:
    """Index in ``_SLOTS`` of the narrowest slot each id fits; their number if none."""
    limits = np.array([1 << bits for _, bits in _SLOTS], np.uint64)
    small = np.searchsorted(limits, np.arange(1 << 16, dtype=np.uint64), side="right").astype(np.uint8)
    if ids.max() < len(small):
        return small[ids]
    return np.searchsorted(limits, ids, side="right").astype(np.uint8)


def unpack(words: np.ndarray, blocks: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` put into ``words``."""
    ids = np.zeros(n, np.uint64)
    if n == 0:
        return ids
    chosen = (words >> np.uint64(60)).astype(np.int64)
    raw = _escaped(chosen)
    held = np.array([1] + [count for count, _ in _SLOTS] + [0])[np.minimum(chosen, len(_SLOTS) + 1)]
    held[raw] = 0
    before = np.cumsum(held) - held
    block = np.searchsorted(blocks, np.arange(len(words)), side="right") - 1
    start = before - before[blocks][block] + block * BLOCK_IDS
    end = np.minimum((block + 1) * BLOCK_IDS, n)
    ids[start[np.flatnonzero(raw) - 1]] = words[raw]
    for k, (count, bits) in enumerate(_SLOTS):
        mine = np.flatnonzero((chosen == k + 1) & ~raw)
        if len(mine):
            mask = np.uint64((1 << bits) - 1)
            first, packed, room = start[mine], words[mine], end[mine] - start[mine]
            for j in range(count):
                if (room <= j).any():
                    first, packed, room = (x[room > j] for x in (first, packed, room))
                ids[first + j] = (packed >> np.uint64(bits * j)) & mask
    return ids


def _escaped(selectors: np.ndarray) -> np.ndarray:
    """Marks the words that hold an escaped id as it is, whatever their top bits say."""
    raw = np.zeros(len(selectors), bool)
    follows = -1
    for k in np.flatnonzero(selectors == _ESCAPE):
        if k != follows:
            raw[k + 1] = True
            follows = k + 1
    return raw

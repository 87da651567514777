"""A minimal perfect hash of whole numbers: n keys to the places 0 to n - 1.

Keys are thrown into twice as many slots as there are keys. Those alone in
their slot mark it; the others go on to the next, smaller level. A key's place
is the number of marks before its own, so the hash takes about four bits a key.
"""

from __future__ import annotations

import numpy as np

_WORD = np.uint64(63)


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    h = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((h >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


class PerfectHash:
    """Built from distinct keys, non-negative and fewer than 2**31."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []  # slots, marks, marks before each word
        before, left = 0, keys.astype(np.uint64)
        while len(left):
            size = (2 * len(left) + 63) // 64 * 64
            at = _slots(left, len(self.levels), size)
            marked = np.bincount(at, minlength=size) == 1
            words = np.packbits(marked, bitorder="little").view("<u8")
            count = np.bitwise_count(words).astype(np.int64)
            self.levels.append((size, words, (before + np.cumsum(count) - count).astype(np.uint32)))
            before += int(count.sum())
            left = left[~marked[at]]
        self.size = before

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place. A key that was not hashed gets any place, or -1."""
        keys, out = keys.astype(np.uint64), np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (size, words, before) in enumerate(self.levels):
            at = _slots(keys[left], level, size)
            word, bit = words[at >> 6], at.astype(np.uint64) & _WORD
            here = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word[here] & ((np.uint64(1) << bit[here]) - np.uint64(1)))
            out[left[here]] = before[at[here] >> 6] + lower
            left = left[~here]
        return out

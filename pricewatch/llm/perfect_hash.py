"""A minimal perfect hash over 64-bit keys: n keys map to 0 .. n - 1 without gaps.

Keys try for a bit of their own, level after level. Those that share a bit go on
to the next level. A key's number is the count of set bits before its own. About
three to four bits a key are stored, and the keys themselves are not.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pricewatch.llm.word_hashes import mixed

#: Bits of a level for each key that reaches it.
SPACE = 2


def _bit(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    return (mixed(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(bits)).astype(np.int64)


@dataclass
class PerfectHash:
    """``words`` holds the bits of all levels, ``sizes`` the words of each level."""

    words: np.ndarray
    sizes: np.ndarray

    def __post_init__(self):
        counts = np.bitwise_count(self.words).astype(np.int64)
        self._before = np.cumsum(counts) - counts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct unsigned 64-bit numbers."""
        levels = []
        while len(keys):
            size = len(keys) * SPACE // 64 + 1
            at = _bit(keys, len(levels), size * 64)
            alone = np.bincount(at, minlength=size * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        return cls(np.concatenate(levels) if levels else np.zeros(0, "<u8"), np.array([len(x) for x in levels], np.int64))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for a key that was not given to ``build``, any number or -1."""
        found, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = _bit(keys[left], level, int(size) * 64)
            word, bit = start + at // 64, (at % 64).astype(np.uint64)
            hit = (self.words[word] >> bit) & np.uint64(1) == 1
            word, bit = word[hit], bit[hit]
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = self._before[word] + np.bitwise_count(below)
            left, start = left[~hit], start + int(size)
        return found

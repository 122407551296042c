"""A minimal perfect hash: numbers a fixed set of keys from 0 without gaps, in about seven bits a key.

Each level hashes the keys that are left to a row of bits and sets those that one key alone falls
on; the other keys go on to the next level.  A key's number is the count of set bits before its
own.  The keys themselves are stored in the order of their numbers, so that a lookup can tell
them from strangers that fall on a set bit.
"""

from __future__ import annotations

from itertools import starmap
from operator import eq

import numpy as np
import xxhash

SPREAD = 2  # bits of a level for each key left


def _at(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """Each hash's place on a level of ``size`` bits."""
    x = hashes + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))) % np.uint64(size)


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


class PerfectHash:
    """Numbers distinct ``keys``; their hashes of 64 bits must differ too."""

    def __init__(self, keys: list[bytes]):
        left = _hashes(keys)
        if len(np.unique(left)) < len(left):
            raise ValueError("keys must differ, also in their hashes")
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # bits by 64, and set bits before each 64
        done = 0
        while len(left):
            size = -(-SPREAD * len(left) // 64) * 64
            at = _at(left, len(self.levels), size).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            upto = done + np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.levels.append((words, np.concatenate([[done], upto[:-1]])))
            done, left = int(upto[-1]), left[~alone[at]]
        self.text, self.ends = b"", np.zeros(1, np.int64)
        order = np.argsort(self._numbers(keys))
        self.text = b"".join([keys[i] for i in order])
        self.ends = np.cumsum([0, *(len(keys[i]) for i in order)])

    def __len__(self) -> int:
        return len(self.ends) - 1

    def _numbers(self, keys: list[bytes]) -> np.ndarray:
        """The number of each key, and any number or -1 for a stranger."""
        hashes, out = _hashes(keys), np.full(len(keys), -1, np.int64)
        todo = np.arange(len(keys))
        for level, (words, before) in enumerate(self.levels):
            at = _at(hashes[todo], level, 64 * len(words))
            word, bit = (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63))
            found = (words[word] & bit) != 0
            out[todo[found]] = (before[word] + np.bitwise_count(words[word] & (bit - np.uint64(1))))[found]
            todo = todo[~found]
        return out

    def keys(self) -> list[bytes]:
        """All keys in the order of their numbers."""
        ends = self.ends.tolist()
        return [self.text[a:b] for a, b in zip(ends, ends[1:])]

    def numbers(self, keys: list[bytes]) -> np.ndarray:
        """The number of each key, -1 for strangers."""
        if not len(self):
            return np.full(len(keys), -1, np.int64)
        out = self._numbers(keys)
        stored = (self.text[a:b] for a, b in zip(self.ends[out].tolist(), self.ends[out + 1].tolist()))
        same = np.fromiter(starmap(eq, zip(stored, keys)), bool, len(keys))
        return np.where(same, out, -1)

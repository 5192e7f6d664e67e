"""What a worker remembers of words it has met: a hash table and ragged arrays in NumPy.

Corpora repeat most of their words, so an encoder works on each new word once and gathers
the rest.  All lookups take whole arrays of 64-bit hashes, without a Python step per word.
"""

from __future__ import annotations

import numpy as np


class WordIndex:
    """Numbers 0, 1, ... for hashes, in the order in which they were added."""

    def __init__(self, bits: int = 12):
        self.n = 0
        self.keys = np.zeros(1 << bits, dtype=np.uint64)
        self.numbers = np.full(1 << bits, -1, dtype=np.int32)

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """The slot that holds each hash, or else the free slot where its search ends."""
        mask = len(self.keys) - 1
        slots = (hashes & np.uint64(mask)).astype(np.int64)
        left = np.flatnonzero((self.numbers[slots] >= 0) & (self.keys[slots] != hashes))
        while len(left):
            at = (slots[left] + 1) & mask
            slots[left] = at
            left = left[(self.numbers[at] >= 0) & (self.keys[at] != hashes[left])]
        return slots

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for unknown ones."""
        return self.numbers[self._probe(hashes)]

    def add(self, hashes: np.ndarray) -> None:
        """Number distinct hashes that aren't known yet."""
        if 2 * (self.n + len(hashes)) > len(self.keys):
            known = self.numbers >= 0
            keys = self.keys[known][np.argsort(self.numbers[known])]
            self.__init__((2 * (self.n + len(hashes))).bit_length())
            self.add(keys)
        numbers = np.arange(self.n, self.n + len(hashes), dtype=np.int32)
        self.n += len(hashes)
        while len(hashes):
            slots = self._probe(hashes)
            # Of several hashes that end at one free slot, one takes it and the rest search on.
            self.numbers[slots], self.keys[slots] = numbers, hashes
            left = self.keys[slots] != hashes
            hashes, numbers = hashes[left], numbers[left]


class Ragged:
    """Lists of numbers end to end in one array that grows."""

    def __init__(self, kind: np.dtype | str):
        self.n = 0
        self.values, self.ends = np.zeros(1 << 12, dtype=kind), np.zeros(1 << 12, dtype=np.int64)

    def _room(self, name: str, n: int) -> None:
        old = getattr(self, name)
        if n > len(old):
            new = np.zeros(max(n, 2 * len(old)), dtype=old.dtype)
            new[:len(old)] = old
            setattr(self, name, new)

    def extend(self, values: np.ndarray, sizes: np.ndarray) -> None:
        """Add ``len(sizes)`` lists, whose numbers stand end to end in ``values``."""
        begin = int(self.ends[self.n])
        self._room("values", begin + len(values))
        self._room("ends", self.n + len(sizes) + 1)
        self.values[begin:begin + len(values)] = values
        self.ends[self.n + 1:self.n + 1 + len(sizes)] = begin + np.cumsum(sizes)
        self.n += len(sizes)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of these rows end to end, and where each begins (with the total at the end)."""
        begins = self.ends[rows]
        sizes = self.ends[rows + 1] - begins
        total = np.concatenate(([0], np.cumsum(sizes)))
        return self.values[np.arange(total[-1]) + np.repeat(begins - total[:-1], sizes)], total

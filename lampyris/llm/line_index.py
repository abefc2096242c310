"""Minimal perfect hashing of 128-bit keys, vectorised with NumPy.

The keys are dropped onto a bit field about twice their number; those that land
alone are placed there, the others go on to the next, smaller field.  A key's
number is the count of set bits before its own, so ``n`` keys get the numbers
0 to n-1.  Other keys get a number too or none; a fingerprint array tells.
"""

from __future__ import annotations

import numpy as np

from lampyris.llm.hashing import mix


def _spot(one: np.ndarray, two: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(one + two * np.uint64(2 * level + 3)) % np.uint64(size)).astype(np.int64)


def build(one: np.ndarray, two: np.ndarray) -> list[np.ndarray]:
    """The bit fields for distinct keys, given as two arrays of uint64."""
    fields = []
    while len(one):
        size = 2 * len(one) + 8
        at = _spot(one, two, len(fields), size)
        alone = np.bincount(at, minlength=size) == 1
        fields.append(np.packbits(alone))
        left = ~alone[at]
        one, two = one[left], two[left]
    return fields


class Lookup:
    """Numbers of keys by the bit fields of :func:`build`."""

    def __init__(self, fields: list[np.ndarray], n: int):
        self.levels, before, left = [], 0, n
        for field in fields:
            size = 2 * left + 8
            bits = np.unpackbits(field, count=size)
            ranks = np.cumsum(bits, dtype=np.int32)
            self.levels.append((size, bits.astype(bool), ranks + np.int32(before - 1)))
            placed = int(ranks[-1])
            before, left = before + placed, left - placed

    def __call__(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The number of each key; -1 if it surely isn't one of those built in."""
        out = np.full(len(one), -1, np.int64)
        rest = np.arange(len(one))
        for level, (size, bits, ranks) in enumerate(self.levels):
            at = _spot(one[rest], two[rest], level, size)
            hit = bits[at]
            out[rest[hit]] = ranks[at[hit]]
            rest = rest[~hit]
        return out

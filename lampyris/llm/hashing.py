"""Hashes of words and word runs, computed for many texts at once with NumPy.

A word is a run of ASCII letters and digits and of non-ASCII characters, in
lower case.  All functions give the same values on every machine.
"""

from __future__ import annotations

import numpy as np

#: Text held at once while hashing, in bytes.
PIECE = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_tables: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2^64."""
    if len(_tables.get("up", ())) < n:
        size = max(n, PIECE + 1)
        for name, base in (("up", _ODD), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _tables[name] = np.cumprod(steps, dtype=np.uint64)
    return _tables["up"][:n], _tables["down"]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run ``values[start:end]``; runs are in order and don't overlap."""
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE, "right")))
        base = starts[i]
        part = values[base:ends[j - 1]].astype(np.uint64) + np.uint64(1)
        up, down = _powers(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up, out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        if len(down) <= len(part):
            _powers(len(part) + 1)
            down = _tables["down"]
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` values, by its start."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up, out=sums[1:])
    return mix((sums[size:] - sums[:n]) * down[:n])


def chunks(texts: list, limit: int = PIECE):
    """Ranges of consecutive texts of about ``limit`` characters together (one text at least)."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit:
            yield start, i
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the texts in order, and the number of words in each text."""
    parts = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    inside = _IS_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    stops = np.cumsum([len(p) + 1 for p in parts])
    counts = np.diff(np.searchsorted(starts, stops, "right"), prepend=0)
    return run_hashes(data, starts, ends), counts


def shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the text each is from.

    A text of fewer words has one shingle of all its words, an empty one has none.
    """
    text_of = np.repeat(np.arange(len(counts)), counts)
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = (total + words[j:n + j]) * _ODD
    whole = text_of[:n] == text_of[len(words) - n:] if n else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    ends = np.cumsum(counts)
    brief = run_hashes(words, ends[short] - counts[short], ends[short])
    return np.concatenate([mix(total[whole]), brief]), np.concatenate([text_of[:n][whole], short])

"""Hashes of words and of runs of words, computed with numpy for a whole text
at a time. Words are separated by ASCII white space."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2^64, at least n."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(1 << n.bit_length(), base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """The hash of every word, in order."""
    data = np.frombuffer(text, np.uint8)
    edge = np.flatnonzero(np.diff(~_SPACE[data], prepend=False, append=False))
    if not len(edge):
        return np.empty(0, np.uint64)
    start, end = edge[::2], edge[1::2]
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of n words, in order."""
    h = words[: len(words) - n + 1].copy() if len(words) >= n else np.empty(0, np.uint64)
    for i in range(1, n):
        h = mix(h * np.uint64(_BASE) + words[i : len(h) + i])
    return h


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct hashes in order. For the few thousand hashes of a text,
    sorting takes a third of the time of numpy's own `unique`."""
    ordered = np.sort(hashes)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]]

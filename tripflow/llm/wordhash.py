"""64-bit hashes of a text's words and of runs of words, computed with numpy inside tasks.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.  Hashes depend on nothing
but the word, so they agree between tasks, executors and runs.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers below ``n`` modulo 2**64, and their inverses."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 14)
        size = 1 << (size - 1).bit_length()
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(both)
    return _powers[0][:n], _powers[1]


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span of the bytes ``raw``; equal for equal bytes, wherever they stand."""
    powers, inverses = _powers_to(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order; empty for null or blank text."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64)
    solid = np.zeros(len(raw) + 2, bool)
    solid[1:-1] = _SOLID[raw]
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return span_hashes(raw, edges[::2], edges[1::2])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` words, in order; a shorter text is one run, no words none."""
    n = len(words)
    length = min(length, n)
    if not n:
        return words
    # From the highest bit of the length down: runs of half the length side by side, then one more word.
    runs, size = words, 1
    for bit in bin(length)[3:]:
        runs, size = runs[:-size] * np.uint64(pow(int(_STEP), size, 1 << 64)) + runs[size:], 2 * size
        if bit == "1":
            runs, size = runs[:-1] * _STEP + words[size:], size + 1
    return mix(runs + np.uint64(length))

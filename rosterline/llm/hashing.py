"""Polynomial hashes of words and of runs of words, 64 bits wide."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x5851F42D4C957F2D
_BYTES = np.random.default_rng(50).integers(0, 2**63, 256, np.uint64) << np.uint64(1) | np.uint64(1)
#: Bytes between words: space and the ASCII controls from tab to carriage return.
_BETWEEN_WORDS = np.isin(np.arange(256), [32, *range(9, 14)])


@lru_cache(2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """2**bits powers of the base and of its inverse, modulo 2**64."""
    steps = np.repeat(np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64), 2**bits, axis=1)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of each hash over all its bits."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of ``values``, the empty one first."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(max(17, len(values).bit_length()))[0][: len(values)], out=sums[1:])
    return sums


def run_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each run from a start up to its end; equal runs have equal ones."""
    return mix((prefixes[ends] - prefixes[starts]) * _powers(max(17, len(prefixes).bit_length()))[1][starts])


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word of ``text``, words being what white space in ASCII parts."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_BETWEEN_WORDS[data]
    starts, ends = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T
    return run_hashes(prefix_hashes(_BYTES[data]), starts, ends)

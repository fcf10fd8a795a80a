"""Hashed word shingles of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from jobscope.llm.convnet import batches

_RANDOM = np.random.default_rng(7)
_BYTE = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(0, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
"""Bytes of words that end at ASCII white space."""

PLAIN = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
"""Bytes of words without ASCII punctuation."""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n, b)), dtype=np.uint64) for b in (_BASE, _INVERSE))


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and factors: (sums[b] - sums[a]) * factors[a] depends on the bytes a..b-1 only."""
    up, down = _powers(1 << max(16, len(data).bit_length()))
    return np.append(np.uint64(0), np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64)), down


def word_hashes(texts: list[bytes], inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and the number of words of each text."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(inside[data], prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    sums, factors = prefix_hashes(data)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return mix((sums[stops] - sums[starts]) * factors[starts]), np.diff(np.searchsorted(starts, ends), prepend=0)


def shingle_sets(texts: list[bytes], n: int, inside: np.ndarray, short: bool = True) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``n`` words.

    With ``short``, a text of fewer words (but one at least) has one shingle, its
    whole sequence; otherwise, and without words, the set is empty.
    """
    for part in batches(texts):
        words, counts = word_hashes(part, inside)
        m = max(0, len(words) - n + 1)
        joined = np.zeros(m, np.uint64)
        for i in range(n):
            joined += words[i : i + m] * _PLACE[i]
        joined, start = mix(joined), 0
        for count in counts.tolist():
            if count >= n:
                yield np.unique(joined[start : start + count - n + 1])
            elif count and short:
                yield mix((words[start : start + count] * _PLACE[:count]).sum(keepdims=True, dtype=np.uint64) + np.uint64(count))
            else:
                yield np.empty(0, np.uint64)
            start += count

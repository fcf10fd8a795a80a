"""Sorted 64-bit numbers as Golomb-Rice coded bytes.

Gaps between neighbours are split at ``k`` bits: the quotient is written in
unary, the remainder in k plain bits.  For evenly spread hashes this is within
half a bit a number of the least possible.
"""

from __future__ import annotations

import numpy as np

_HEAD = 9


def encode(numbers: np.ndarray) -> bytes:
    """Code ascending uint64 ``numbers`` (repeats allowed)."""
    if not len(numbers):
        return b""
    gaps = np.diff(numbers, prepend=np.uint64(0))
    k = max(0, int(numbers[-1] // np.uint64(len(numbers))).bit_length() - 1)
    quotients = (gaps >> np.uint64(k)).astype(np.int64)
    unary = np.ones(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 0
    plain = ((gaps[:, None] >> np.arange(k, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    head = len(numbers).to_bytes(8, "little") + bytes([k])
    return head + np.packbits(plain.ravel()).tobytes() + np.packbits(unary).tobytes()


def decode(code: bytes) -> np.ndarray:
    """The numbers that ``encode`` was given."""
    if not code:
        return np.empty(0, np.uint64)
    n, k = int.from_bytes(code[:8], "little"), code[8]
    split = _HEAD + (n * k + 7) // 8
    plain = np.unpackbits(np.frombuffer(code[_HEAD:split], np.uint8), count=n * k).reshape(n, k)
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(code[split:], np.uint8)) == 0)[:n]
    gaps = np.diff(stops, prepend=-1).astype(np.uint64) - np.uint64(1) << np.uint64(k)
    for bit in range(k):
        gaps += plain[:, bit].astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps, dtype=np.uint64)

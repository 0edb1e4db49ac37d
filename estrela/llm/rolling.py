"""Hashes of words and of moving windows, computed for many texts at once.

A prefix sum of symbol values times powers of an odd number gives the hash of any stretch as a
difference, in 64-bit arithmetic. Texts of any length are worked through in blocks.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 20
U = np.uint64


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, U)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def byte_values() -> np.ndarray:
    """A fixed random 64-bit value for each byte."""
    return np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=U) * U(2) + U(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole value."""
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


class Stretches:
    """Hashes of stretches of ``values``."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, U)
        np.cumsum(values * _powers(BASE, n), out=self.sums[1:])
        self.inverse = _powers(pow(BASE, -1, 1 << 64), n + 1)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``values[start:end]`` for each pair; equal stretches hash alike wherever they are."""
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(U))

    def moving(self, width: int) -> np.ndarray:
        """Hash of every stretch of ``width`` values."""
        n = len(self.sums) - width
        return mixed((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


def joined_bytes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts, with the end last."""
    raw = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw], dtype=np.int64)])


def joined_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts in one array, and where each text starts, with the end last."""
    data, offsets = joined_bytes([t + " " if t else " " for t in texts])
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = ~np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
    starts, ends = np.flatnonzero(letter[1:] & ~letter[:-1]), np.flatnonzero(letter[:-1] & ~letter[1:])
    hashes, at = np.empty(len(starts), U), 0
    while at < len(starts):
        upto = max(int(np.searchsorted(ends, starts[at] + BLOCK, side="right")), at + 1)
        first = starts[at]
        block = Stretches(byte_values()[data[first:ends[upto - 1]]])
        hashes[at:upto] = block.hash(starts[at:upto] - first, ends[at:upto] - first)
        at = upto
    return hashes, np.searchsorted(starts, offsets)

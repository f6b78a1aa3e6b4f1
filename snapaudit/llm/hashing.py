"""Hashes of substrings from running sums, for whole batches of text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xBF58476D1CE4E5B9)


#: Powers are kept for one length at a time; all data up to this length share them.
LEAST_POWERS = 1 << 21


@lru_cache(2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SubstringHashes:
    """Equal substrings of any two texts have equal hashes."""

    def __init__(self, data: np.ndarray, base: int = BASE):
        n = max(LEAST_POWERS, 1 << (len(data) + 1).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        # Bytes are spread first, so that runs of small values do not cancel out.
        np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * _powers(base, n)[:len(data)], out=self.sums[1:])
        self.back = _powers(pow(base, -1, 1 << 64), n)

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``first`` up to ``last``."""
        return mix((self.sums[last] - self.sums[first]) * self.back[first])

"""Constant-time polynomial hashing of any slice of a sequence."""

from __future__ import annotations

import numpy as np

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_SPLITMIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values.view(np.uint64) + np.uint64(GOLDEN_RATIO_64)
    for shift, multiplier in zip((30, 27), _SPLITMIX):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_multipliers(count: int) -> np.ndarray:
    """Return `count` deterministic, pseudorandom odd multipliers."""
    return mixed(np.arange(count)) | np.uint64(1)


class PrefixHashes:
    """Polynomial prefix hashes: `sums[i]` is the sum of `symbols[j] * base ** (j + 1)` for j < i, modulo 2^64.

    The base is odd and therefore has a modular inverse. `scales[i]` is `base ** -i`, which shifts the hash
    of a slice starting at i to offset 0.
    """

    def __init__(self, symbols: np.ndarray, base: int = GOLDEN_RATIO_64):
        self.sums = _powers(base, len(symbols) + 1)
        self.sums[0] = 0
        self.sums[1:] *= symbols
        np.cumsum(self.sums, out=self.sums)
        self.scales = _powers(pow(base, -1, 1 << 64), len(symbols) + 1)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * self.scales[starts]

    def rolling(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of the given length."""
        return (self.sums[length:] - self.sums[:-length]) * self.scales[:-length]


def _powers(base: int, count: int) -> np.ndarray:
    offset_powers = np.uint64(base) ** np.arange(1024, dtype=np.uint64)
    block_powers = np.uint64(base) ** np.arange(0, count, 1024, dtype=np.uint64)
    return np.multiply.outer(block_powers, offset_powers).ravel()[:count]

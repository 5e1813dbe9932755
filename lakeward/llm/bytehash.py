"""64-bit hashes of all stretches of a byte string that a caller asks for, without a loop over them."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240607)
_VALUES = _RANDOM.integers(1, 2**64, 256, np.uint64)  # a random number for each byte
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2**64, ``count`` of them at least."""
    if base not in _POWERS or len(_POWERS[base]) < count:
        steps = np.full(1 << max(16, count.bit_length()), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base]


def mix(numbers: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = numbers ^ (numbers >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Stretches:
    """Answers for the hash of ``data[start:stop]``, for whole arrays of starts and stops at once."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _powers(_BASE, len(data) + 1)[: len(data)], out=self._sums[1:])
        self._back = _powers(_INVERSE, len(data) + 1)

    def hash(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self._sums[stops] - self._sums[starts]) * self._back[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every stretch of ``length`` bytes, in order."""
        count = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:count]) * self._back[:count]) if count > 0 else np.zeros(0, np.uint64)

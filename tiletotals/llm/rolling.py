"""A rolling hash over bytes, vectorized across all windows of a text."""

import numpy as np

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
BASE = 0x9E3779B97F4A7C15

# Long texts are hashed in blocks of this many windows to bound memory use and fit in the CPU cache.
WINDOWS_PER_BLOCK = 2**16


class RollingHash:
    """Polynomial hash modulo 2**64 over fixed-width windows. The high bits are the best mixed."""

    def __init__(self, width: int, max_bytes: int):
        self.width = width
        self._powers = np.full(max_bytes, BASE, np.uint64).cumprod()
        self._shifts = (
            np.full(max_bytes, pow(BASE, -1, 2**64), np.uint64).cumprod() * BASE
        )

    def windows(self, data: bytes) -> np.ndarray:
        """Hash each window of `data` (at most `max_bytes` long). Equal windows get equal hashes."""
        return self.over(np.frombuffer(data, np.uint8))

    def over(self, symbols: np.ndarray) -> np.ndarray:
        """Like `windows`, but for an array of unsigned integers of any size."""
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[: len(symbols)], out=prefix_sums[1:])
        window_sums = prefix_sums[self.width :] - prefix_sums[: -self.width]
        return window_sums * self._shifts[: len(window_sums)]

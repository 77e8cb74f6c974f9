"""A keyed permutation of 0 to n - 1 that any task can evaluate without a lookup table."""

import hashlib
from collections.abc import Sequence

import numpy as np

N_ROUNDS = 8

# The multipliers of the SplitMix64 finaliser.
MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
MIX_MULTIPLIER_2 = 0x94D049BB133111EB


class FeistelPermutation:
    """A Feistel network over the next power of four, with cycle-walking (Black and Rogaway, 2002).

    Outputs of `size` or more are passed through the network again until they are in range, which
    takes at most four passes on average.
    """

    def __init__(self, size: int, key: int):
        self.size = size
        self._half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
        self._keys = np.frombuffer(
            hashlib.shake_128(str(key).encode()).digest(8 * N_ROUNDS), "<u8"
        )

    def slots(self, indices: Sequence[int]) -> np.ndarray:
        """Apply the permutation, mapping each index to its slot."""
        return self._walk(indices, self._keys)

    def numbers(self, slots: Sequence[int]) -> np.ndarray:
        """Apply the inverse permutation, mapping each slot to its original index."""
        return self._walk(slots, self._keys[::-1])

    def _walk(self, inputs: Sequence[int], round_keys: np.ndarray) -> np.ndarray:
        values = np.array(inputs, np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers below {self.size} have a slot")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, 1 << self._half_bits)
        for key in round_keys:
            mixed = right + key
            mixed = (mixed ^ mixed >> 30) * MIX_MULTIPLIER_1
            mixed = (mixed ^ mixed >> 27) * MIX_MULTIPLIER_2
            left, right = right, left ^ mixed >> (64 - self._half_bits)
        return right << self._half_bits | left

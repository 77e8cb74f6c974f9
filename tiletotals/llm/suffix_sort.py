"""Hash-based suffix sorting, and detection of repeated windows from the resulting suffix arrays.

This runs within one task on complete buckets of text segments; `repeats` builds and partitions them.
"""

import itertools
import random
from collections.abc import Sequence

import numpy as np

# A Mersenne prime, small enough that long prefix sums do not overflow 64 bits.
MODULUS = 2**31 - 1


class HashedSuffixes:
    """Suffixes and their polynomial prefix hashes. Methods are vectorized over pairs of indices."""

    def __init__(self, suffixes: Sequence[bytes], base: int, modulus: int):
        self.lengths = np.array([len(suffix) for suffix in suffixes])
        width = int(self.lengths.max()) + 1
        padded = b"".join(suffix.ljust(width, b"\0") for suffix in suffixes)
        # Reserve 0 as the end-of-suffix sentinel, which sorts before every byte.
        self.symbols = (
            np.frombuffer(padded, np.uint8).reshape(-1, width).astype(np.int16)
        )
        self.symbols += np.arange(width) < self.lengths[:, None]
        powers = np.array([pow(base, exponent, modulus) for exponent in range(width)])
        self.prefixes = ((self.symbols * powers).cumsum(axis=1) % modulus).astype(
            np.int32
        )

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Binary search for the longest common prefix (LCP) length. Collisions can inflate it."""
        limit = np.minimum(self.lengths[a], self.lengths[b])
        lcp = np.zeros_like(limit)
        for bit in reversed(range(self.symbols.shape[1].bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            hashes_match = (
                self.prefixes[a, candidate - 1] == self.prefixes[b, candidate - 1]
            )
            lcp = np.where(hashes_match, candidate, lcp)
        return lcp

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a negative value where `a` sorts first, a positive one where `b` does, else zero."""
        lcp = self.common_extension(a, b)
        return self.symbols[a, lcp] - self.symbols[b, lcp]

    def confirms(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Verify bytewise that each `a` shares `lcp` bytes with `b` and does not sort after it."""
        in_prefix = np.arange(self.symbols.shape[1]) < lcp[:, None]
        mismatches = (self.symbols[a] != self.symbols[b]) & in_prefix
        next_a = self.symbols[a, lcp]
        next_b = self.symbols[b, lcp]
        return not mismatches.any() and bool(((next_a < next_b) | (next_a == 0)).all())


def sort_suffixes(
    buckets: np.ndarray, suffixes: Sequence[bytes], modulus: int = MODULUS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) array for each bucket.

    `buckets` must be ascending. The first entry of each bucket has an LCP of -1. The order is
    correct if every adjacent pair is, so one pass over the bytes detects any hash collision that
    affected the result. In that case the sort is retried with a different base.
    """
    non_first = np.flatnonzero(buckets[1:] == buckets[:-1]) + 1
    for attempt in itertools.count():
        hashed = HashedSuffixes(
            suffixes, random.Random(attempt).randrange(2, modulus), modulus
        )
        order = _merge_sort(buckets, hashed)
        lcp = np.full(len(order), -1)
        lcp[non_first] = hashed.common_extension(order[non_first - 1], order[non_first])
        if hashed.confirms(order[non_first - 1], order[non_first], lcp[non_first]):
            return order, lcp


def find_shared_windows(
    buckets: np.ndarray, anchors: np.ndarray, segments: Sequence[bytes], width: int
) -> np.ndarray:
    """Return a boolean mask of the windows that also occur in another segment.

    Entry [i, n] refers to the window that starts n bytes before segment i's anchor. Equal windows
    have their anchor at the same offset, so they are adjacent both among the sorted suffixes that
    start at the anchors and among the sorted, reversed prefixes that end there.
    """
    forward = sort_suffixes(
        buckets, [segment[pos : pos + width] for segment, pos in zip(segments, anchors)]
    )
    backward = sort_suffixes(
        buckets, [segment[:pos][::-1] for segment, pos in zip(segments, anchors)]
    )
    is_shared = np.zeros((len(segments), anchors.max() + 1), bool)
    # Equivalence classes change only at offsets where an LCP crosses the required length.
    offsets = np.union1d(width - forward[1], backward[1] + 1)
    offsets = offsets[offsets < is_shared.shape[1]]
    for offset, next_offset in itertools.pairwise([*offsets, is_shared.shape[1]]):
        classes = _assign_prefix_classes(*forward, width - offset) * len(
            segments
        ) + _assign_prefix_classes(*backward, offset)
        _, inverse, counts = np.unique(classes, return_inverse=True, return_counts=True)
        is_shared[:, offset:next_offset] = (counts[inverse] > 1)[:, None]
    return is_shared


def _assign_prefix_classes(
    order: np.ndarray, lcp: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Assign each suffix a class id, shared by suffixes whose first `prefix_length` bytes match."""
    classes = np.empty_like(order)
    classes[order] = np.cumsum(lcp < prefix_length) - 1
    return classes


def _merge_sort(buckets: np.ndarray, hashed: HashedSuffixes) -> np.ndarray:
    """Merge sort all buckets at once, bottom-up, ranking each entry in the run it merges with."""
    bucket_start = np.searchsorted(buckets, buckets)
    bucket_end = np.searchsorted(buckets, buckets, "right")
    order = positions = np.arange(len(buckets))
    run_length = 1
    while run_length < (bucket_end - bucket_start).max():
        start = positions - (positions - bucket_start) % (2 * run_length)
        middle = np.minimum(start + run_length, bucket_end)
        stop = np.minimum(start + 2 * run_length, bucket_end)
        is_left = positions < middle
        low = np.where(is_left, middle, start)
        high = np.where(is_left, stop, middle)
        while len(active := np.flatnonzero(low < high)):
            probe = (low[active] + high[active]) // 2
            sign = hashed.compare(order[probe], order[active])
            probe_precedes = (sign < 0) | ((sign == 0) & ~is_left[active])
            low[active[probe_precedes]] = probe[probe_precedes] + 1
            high[active[~probe_precedes]] = probe[~probe_precedes]
        order = order[np.argsort(positions + low - middle, kind="stable")]
        run_length *= 2
    return order

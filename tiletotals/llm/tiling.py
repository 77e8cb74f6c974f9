"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of texts."""

import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# The Karp-Rabin hash: a polynomial in an arbitrary base, modulo a Mersenne prime.
BASE = 1_000_003
MODULUS = 2**61 - 1


class Tile(NamedTuple):
    """A run of `length` words that occurs in both texts."""

    item_start: int
    doc_start: int
    length: int


def greedy_string_tiling(
    item: Sequence[str], doc: Sequence[str | None], min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked words, down to `min_match` words.

    Ties are broken by the earliest position in the item, then in the document. None never matches
    any word.
    """
    word_ids = {word: word_id for word_id, word in enumerate(item, start=1)}
    # Id 0 marks a word that is already in a tile or does not occur in the item.
    pattern = [word_ids[word] for word in item]
    text = [word_ids.get(word, 0) for word in doc]
    tiles = []
    search_length = min(len(pattern), len(text))
    while search_length >= min_match:
        heap = sorted(_find_maximal_matches(pattern, text, search_length))
        while heap:
            neg_length, p, t = heapq.heappop(heap)
            unmarked = [
                bool(pattern[p + n] and text[t + n]) for n in range(-neg_length)
            ]
            if all(unmarked):
                tiles.append(Tile(p, t, len(unmarked)))
                pattern[p : p + len(unmarked)] = text[t : t + len(unmarked)] = [
                    0
                ] * len(unmarked)
                continue
            for is_unmarked, run in itertools.groupby(unmarked):
                length = len(list(run))
                if is_unmarked and length >= search_length:
                    heapq.heappush(heap, (-length, p, t))
                p, t = p + length, t + length
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles


def _find_maximal_matches(
    pattern: list[int], text: list[int], search_length: int
) -> Iterator[tuple]:
    """Yield (-length, pattern start, text start) for unmarked matches of at least `search_length`."""
    starts_by_hash = defaultdict(list)
    for p, window_hash in _rolling_hashes(pattern, search_length):
        starts_by_hash[window_hash].append(p)
    for t, window_hash in (
        _rolling_hashes(text, search_length) if starts_by_hash else ()
    ):
        for p in starts_by_hash.get(window_hash, ()):
            if p and t and pattern[p - 1] == text[t - 1] != 0:
                continue
            length = 0
            limit = min(len(pattern) - p, len(text) - t)
            while length < limit and pattern[p + length] == text[t + length] != 0:
                length += 1
            if length >= search_length:
                yield -length, p, t


def _rolling_hashes(word_ids: list[int], width: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and hash of each window that contains no marked word (id 0)."""
    outgoing_power = pow(BASE, width, MODULUS)
    window_hash = 0
    run_length = 0
    for position, word_id in enumerate(word_ids):
        if not word_id:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            word_ids[position - width] * outgoing_power if run_length > width else 0
        )
        window_hash = (window_hash * BASE + word_id - outgoing_term) % MODULUS
        if run_length >= width:
            yield position - width + 1, window_hash

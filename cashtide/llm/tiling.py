"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on arrays of word hashes."""

from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np

# The base must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)

Tile = tuple[int, int, int]


def compute_rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash modulo 2**64 of each ``width``-word window in linear time."""
    n_windows = max(len(words) - width + 1, 0)
    powers = np.cumprod(np.full(len(words), _HASH_BASE, np.uint64))
    prefix_sums = np.cumulative_sum(
        words.view(np.uint64) * powers, include_initial=True
    )
    inverse_powers = np.cumprod(np.full(n_windows, _HASH_BASE_INVERSE, np.uint64))
    return ((prefix_sums[width:] - prefix_sums[:n_windows]) * inverse_powers).view(
        np.int64
    )


def find_greedy_tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Greedily mark the longest unmarked match until none of at least ``min_match`` words remains.

    Each tile is ``(item_start, text_start, length)``. Ties in length are broken by the earliest
    start in the item, then the earliest start in the text.
    """
    item_unmarked = np.ones(len(item), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles, width = [], min(len(item), len(text))
    while width >= min_match and item_unmarked.sum() >= min_match:
        matches = _find_maximal_matches(item, text, item_unmarked, text_unmarked, width)
        heapify(matches)
        while matches:
            negative_length, i, t = heappop(matches)
            length = -negative_length
            unmarked = item_unmarked[i : i + length] & text_unmarked[t : t + length]
            if unmarked.all():
                item_unmarked[i : i + length] = text_unmarked[t : t + length] = False
                tiles.append((i, t, length))
            elif unmarked.sum() >= width:
                boundaries = np.flatnonzero(
                    np.diff(unmarked, prepend=False, append=False)
                )
                for start, stop in boundaries.reshape(-1, 2).tolist():
                    if stop - start >= width:
                        heappush(matches, (start - stop, i + start, t + start))
        width = max(width // 2, min_match) if width > min_match else 0
    return tiles


def _find_maximal_matches(
    item: np.ndarray,
    text: np.ndarray,
    item_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    width: int,
) -> list[Tile]:
    """Find unmarked matches of at least ``width`` words as ``(-length, item_start, text_start)``."""
    starts_by_hash = defaultdict(list)
    for i, window_hash in _hash_unmarked_windows(item, item_unmarked, width):
        starts_by_hash[window_hash].append(i)
    matches = []
    for t, window_hash in _hash_unmarked_windows(text, text_unmarked, width):
        for i in starts_by_hash.get(window_hash, ()):
            if (
                i
                and t
                and item[i - 1] == text[t - 1]
                and item_unmarked[i - 1]
                and text_unmarked[t - 1]
            ):
                continue
            max_length = min(len(item) - i, len(text) - t)
            item_slice = slice(i, i + max_length)
            text_slice = slice(t, t + max_length)
            is_match = (
                (item[item_slice] == text[text_slice])
                & item_unmarked[item_slice]
                & text_unmarked[text_slice]
            )
            length = max_length if is_match.all() else int(is_match.argmin())
            if length >= width:
                matches.append((-length, i, t))
    return matches


def _hash_unmarked_windows(words: np.ndarray, unmarked: np.ndarray, width: int) -> zip:
    marked_counts = np.cumulative_sum(~unmarked, include_initial=True)
    starts = np.flatnonzero(marked_counts[width:] == marked_counts[:-width])
    return zip(starts.tolist(), compute_rolling_hashes(words, width)[starts].tolist())

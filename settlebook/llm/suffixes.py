"""Suffix arrays and longest previous factors for a single partition of a corpus."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from settlebook.llm import arrays

_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_MASK = np.uint64(2**17 - 1)


def anchor_length(width: int) -> int:
    """Return the anchor length in bytes for a window of `width` bytes."""
    return 8 * min(max(width // 32, 1), 3)


def anchored_runs(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Group consecutive windows of `width` bytes into runs that share an anchor.

    A window's anchor is its minimizer, the leftmost short substring with the smallest hash, so
    equal windows have equal anchors. Returns each run's start, window count, anchor position and
    anchor hash.
    """
    words = arrays.sliding_uint64(data)
    length = anchor_length(width)
    n_candidates = width - length + 1
    n_windows = len(data) - width + 1
    anchors = np.full(len(data), -1, np.int32)
    for chunk_start in range(0, n_windows, _WINDOWS_PER_CHUNK):
        chunk_end = min(chunk_start + _WINDOWS_PER_CHUNK, n_windows)
        hashes = _substring_hashes(
            words, length, slice(chunk_start, chunk_end + n_candidates - 1)
        )
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        anchors[chunk_start:chunk_end] = (
            _sliding_minimum(sort_keys, n_candidates) & _POSITION_MASK
        ) + chunk_start
    tail_lengths = np.minimum(np.diff(offsets), width - 1)
    anchors[arrays.ranges(offsets[1:] - tail_lengths, tail_lengths)] = -1

    boundaries = np.flatnonzero(np.diff(anchors, prepend=np.int32(-1)))
    is_valid = anchors[boundaries[:-1]] >= 0
    starts = boundaries[:-1][is_valid]
    return (
        starts,
        np.diff(boundaries)[is_valid],
        anchors[starts],
        _substring_hashes(words, length, anchors[starts]),
    )


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return the length of the longest match at a smaller position for each suffix at `starts`.

    Suffixes are compared up to `depth` bytes. In suffix order, the best earlier match is the
    nearest entry with a smaller position on either side (Crochemore and Ilie, 2008).
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel())
    prefixes = prefixes[suffix_array]
    positions = positions[suffix_array]
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp = mismatches.argmax(axis=1)
    lcp[~mismatches[np.arange(len(lcp)), lcp]] = depth

    factors = np.empty(len(starts), np.int64)
    factors[suffix_array] = np.maximum(
        _lcp_with_previous_smaller(positions, lcp),
        _lcp_with_previous_smaller(positions[::-1], lcp[::-1])[::-1],
    )
    return factors


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each entry's LCP length with the nearest preceding entry of smaller position.

    Uses pointer jumping over `lcp`, the longest common prefix lengths of adjacent entries.
    """
    previous = np.arange(len(positions)) - 1
    match_lengths = np.concatenate([[0], lcp])
    active = np.flatnonzero(match_lengths)
    while len(active := active[positions[previous[active]] > positions[active]]):
        skipped = previous[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        previous[active] = previous[skipped]
        active = active[match_lengths[active] > 0]
    return match_lengths


def _substring_hashes(
    words: np.ndarray, length: int, starts: slice | np.ndarray
) -> np.ndarray:
    hashes = words[starts] * arrays.GOLDEN_RATIO_64
    for offset in range(8, length, 8):
        hashes ^= hashes >> np.uint64(29)
        hashes += words[offset:][starts]
        hashes *= arrays.GOLDEN_RATIO_64
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values

"""Suffix array construction using merge sort with hash-based comparisons.

Two suffixes are compared in logarithmic time: a binary search over polynomial prefix hashes finds
their longest common extension, and the next byte determines their order. The final order is verified
against the raw bytes, so a hash collision causes a retry with a new base, never a wrong result.
All merges at one level are vectorized together, so each comparison step is one NumPy call.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakeferry.llm.hashing import GOLDEN_RATIO_64, PrefixHashes
from lakeferry.llm.ragged import concat_ranges, run_offsets

# A long merge is split into output chunks of this many elements, which are filled in lockstep.
_STRETCH = 8
_PAIRS_PER_BATCH = 16_384

Comparator = Callable[[np.ndarray, np.ndarray], np.ndarray]


def rank_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    base: int = GOLDEN_RATIO_64,
) -> np.ndarray:
    """Rank the suffixes of `text` at `starts`, truncated to `lengths`, by group and then lexicographically.

    Ranks are dense, and two are equal if and only if the strings are identical and in the same group.
    """
    order = np.argsort(groups)
    group_offsets = run_offsets(groups[order])
    non_first_idx = concat_ranges(group_offsets[:-1] + 1, np.diff(group_offsets) - 1)
    rank_deltas = np.ones(len(order), np.int64)
    while len(non_first_idx):
        _merge_sort(
            order,
            group_offsets[:-1],
            group_offsets[1:],
            _make_hash_comparator(text, starts, lengths, base),
        )
        rank_deltas[non_first_idx] = _compare_bytes(
            text, starts, lengths, order[non_first_idx - 1], order[non_first_idx]
        )
        # Inconsistent comparisons can make two merge chunks take the same suffix and drop another.
        if rank_deltas.min() >= 0 and np.bincount(order).max() == 1:
            break
        order = np.argsort(groups)
        base = random.Random(base).getrandbits(64) | 1
    ranks = np.empty_like(rank_deltas)
    ranks[order] = np.cumsum(rank_deltas) - 1
    return ranks


def longest_common_extensions(
    hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length at each pair of positions, compared by hash and capped at `limits`."""
    a_sums = hashes.sums[a]
    a_scales = hashes.scales[a]
    b_sums = hashes.sums[b]
    b_scales = hashes.scales[b]
    lcp = np.zeros(len(a), np.int64)
    for bit in reversed(range(int(limits.max(initial=0)).bit_length())):
        candidate = np.minimum(lcp + (1 << bit), limits)
        is_match = (hashes.sums[a + candidate] - a_sums) * a_scales == (
            hashes.sums[b + candidate] - b_sums
        ) * b_scales
        lcp += is_match * (1 << bit)
    return np.minimum(lcp, limits)


def _make_hash_comparator(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
) -> Comparator:
    hashes = PrefixHashes(text, base)

    def compute_lcp(a: np.ndarray, b: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return longest_common_extensions(hashes, a, b, limits)

    return (
        lambda first, second: _compare_suffixes(
            text, starts, lengths, first, second, compute_lcp
        )
        >= 0
    )


def _compare_bytes(
    text: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
) -> np.ndarray:
    width = int(lengths.max()) + 1
    windows = sliding_window_view(np.pad(text, (0, width)), width)

    def compute_lcp(a: np.ndarray, b: np.ndarray, limits: np.ndarray) -> np.ndarray:
        is_mismatch = windows[a] != windows[b]
        is_mismatch[np.arange(len(a)), limits] = True
        return is_mismatch.argmax(axis=1)

    return _compare_suffixes(text, starts, lengths, first, second, compute_lcp)


def _compare_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    compute_lcp: Callable,
) -> np.ndarray:
    """Return 1, 0 or -1 for each pair when the second suffix is greater than, equal to or less than the first."""
    signs = np.empty(len(first), np.int64)
    for offset in range(0, len(first), _PAIRS_PER_BATCH):
        batch = slice(offset, offset + _PAIRS_PER_BATCH)
        a = starts[first[batch]]
        a_lengths = lengths[first[batch]]
        b = starts[second[batch]]
        b_lengths = lengths[second[batch]]
        limits = np.minimum(a_lengths, b_lengths)
        lcp = compute_lcp(a, b, limits)
        byte_diff = text.take(b + lcp, mode="clip").astype(np.int64) - text.take(
            a + lcp, mode="clip"
        )
        signs[batch] = np.sign(
            np.where(lcp == limits, b_lengths - a_lengths, byte_diff)
        )
    return signs


def _merge_sort(
    order: np.ndarray, starts: np.ndarray, ends: np.ndarray, in_order: Comparator
) -> None:
    """Sort each slice `order[start:end]` in place with a bottom-up merge sort."""
    width = 1
    while (unsorted := ends - starts > width).any():
        starts, ends = starts[unsorted], ends[unsorted]
        _, left, end = _split_ranges(starts, ends, 2 * width)
        middle = left + width
        needs_merge = middle < end
        needs_merge[needs_merge] = ~in_order(
            order[middle[needs_merge] - 1], order[middle[needs_merge]]
        )
        if needs_merge.any():
            _merge(
                order,
                left[needs_merge],
                middle[needs_merge],
                end[needs_merge],
                in_order,
            )
        width *= 2


def _merge(
    order: np.ndarray,
    left: np.ndarray,
    middle: np.ndarray,
    end: np.ndarray,
    in_order: Comparator,
) -> None:
    """Merge each pair of sorted runs `order[left:middle]` and `order[middle:end]`."""
    pair_idx, out, stop = _split_ranges(left, end, _STRETCH)
    middle, end = middle[pair_idx], end[pair_idx]

    # Binary search for how much of the left run precedes each output chunk.
    low = np.maximum(left[pair_idx], out - (end - middle))
    high = np.minimum(middle, out)
    while len(pending := np.flatnonzero(low < high)):
        pivot = (low[pending] + high[pending]) // 2
        precedes = in_order(
            order[pivot], order[middle[pending] + out[pending] - pivot - 1]
        )
        low[pending[precedes]] = pivot[precedes] + 1
        high[pending[~precedes]] = pivot[~precedes]

    source, i, j = order.copy(), low, middle + out - low
    while len(out):
        from_left = i < middle
        has_both = from_left & (j < end)
        from_left[has_both] = in_order(source[i[has_both]], source[j[has_both]])
        order[out] = source[np.where(from_left, i, j)]
        active = out + 1 < stop
        i, j, out, stop, middle, end = (
            x[active]
            for x in (i + from_left, j + ~from_left, out + 1, stop, middle, end)
        )


def _split_ranges(
    starts: np.ndarray, ends: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most `chunk_size`, returning each chunk's range index, start and end."""
    counts = (ends - starts + chunk_size - 1) // chunk_size
    range_idx = np.repeat(np.arange(len(starts)), counts)
    chunk_starts = starts[range_idx] + chunk_size * concat_ranges(0, counts)
    return (
        range_idx,
        chunk_starts,
        np.minimum(chunk_starts + chunk_size, ends[range_idx]),
    )

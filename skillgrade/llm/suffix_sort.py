"""Suffix sorting with hash-based comparisons.

Prefix sums of a polynomial hash give the hash of any substring in constant time. A binary search over these hashes
finds the longest common extension of two suffixes, and the next byte determines their order. A merge sort built on
this takes logarithmic time per comparison, regardless of the length of the longest common prefix (LCP).
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skillgrade.llm.arrays import CHUNK_BYTES, concat_ranges
from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

HASH_BASE = 0x9E3779B5

Extension = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def hashed_extension(data: np.ndarray, base: int) -> Extension:
    """Build a function for the LCP length at positions ``a`` and ``b``, up to ``limit``. Hash collisions inflate it."""
    powers = np.cumprod(np.full(len(data) + 1, base, np.uint32), dtype=np.uint32)
    prefix_sums = np.zeros(len(data) + 1, np.uint32)
    np.cumsum(data * powers[:-1], out=prefix_sums[1:])

    def compute_lcp(a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        scale_a, scale_b = powers[b], powers[a]
        start_diff = prefix_sums[a] * scale_a - prefix_sums[b] * scale_b
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            np.copyto(
                lcp,
                candidate,
                where=prefix_sums[a + candidate] * scale_a
                - prefix_sums[b + candidate] * scale_b
                == start_diff,
            )
        return lcp

    return compute_lcp


def exact_extension(data: np.ndarray, max_length: int) -> Extension:
    """Build an exact version of ``hashed_extension`` that compares bytes directly, for limits up to ``max_length``."""
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(max_length + 1, np.uint8)]), max_length + 1
    )
    chunk_size = max(CHUNK_BYTES // (max_length + 1), 1)

    def compute_lcp(a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        lcp = np.empty(len(a), np.int64)
        for offset in range(0, len(a), chunk_size):
            is_mismatch = (
                windows[a[offset : offset + chunk_size]]
                != windows[b[offset : offset + chunk_size]]
            )
            is_mismatch[:, -1] = True
            lcp[offset : offset + chunk_size] = is_mismatch.argmax(axis=1)
        return np.minimum(lcp, limit)

    return compute_lcp


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_sizes: np.ndarray,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of ``data``, truncated to ``lengths``, within each consecutive group.

    Returns each suffix's rank and the LCP array: for each rank, the prefix length shared with the previous rank, or -1
    at the start of a group. Adjacent suffixes are verified byte by byte, and if a hash collision has misordered any,
    the sort is rerun without hashes. The result is therefore exact.
    """
    padded = np.append(data, np.uint8(0))
    group_positions = concat_ranges(0, group_sizes)
    non_first_idx = np.flatnonzero(group_positions)
    exact = exact_extension(data, int(lengths.max(initial=0)))

    def compare(
        extension: Extension, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        limit = np.minimum(lengths[a], lengths[b])
        lcp = extension(starts[a], starts[b], limit)
        is_next_byte_less = padded[starts[a] + lcp] < padded[starts[b] + lcp]
        return np.where(lcp == limit, lengths[a] == limit, is_next_byte_less), lcp

    order = _merge_sort(
        group_positions,
        lambda a, b, hashed=hashed_extension(data, base): compare(hashed, a, b)[0],
    )
    is_ordered, lcp = compare(exact, order[non_first_idx - 1], order[non_first_idx])
    if not is_ordered.all():
        order = _merge_sort(group_positions, lambda a, b: compare(exact, a, b)[0])
        _, lcp = compare(exact, order[non_first_idx - 1], order[non_first_idx])

    ranks = np.empty_like(order)
    lcp_array = np.full(len(order), -1)
    ranks[order], lcp_array[non_first_idx] = np.arange(len(order)), lcp
    return ranks, lcp_array


def _merge_sort(
    group_positions: np.ndarray,
    is_ordered: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Run a stable bottom-up merge sort on all groups at once. ``group_positions`` counts from 0 within each group."""
    order = np.arange(len(group_positions))
    for level in range(int(group_positions.max(initial=0)).bit_length()):
        run_length = 1 << level
        is_right = group_positions & run_length != 0
        right_idx = np.flatnonzero(is_right)
        right_items = order[right_idx]
        left_starts = right_idx - (group_positions[right_idx] & 2 * run_length - 1)

        # For each element of a right run, binary search for the number of left-run elements that precede it.
        n_preceding = np.where(
            is_ordered(order[left_starts + run_length - 1], right_items), run_length, 0
        )
        search_idx = np.flatnonzero(n_preceding == 0)
        for bit in reversed(range(level if len(search_idx) else 0)):
            precedes = is_ordered(
                order[
                    left_starts[search_idx] + n_preceding[search_idx] + (1 << bit) - 1
                ],
                right_items[search_idx],
            )
            n_preceding[search_idx[precedes]] += 1 << bit
        is_from_right = np.zeros(len(order), bool)
        is_from_right[
            right_idx
            - run_length
            + np.maximum.accumulate(left_starts + n_preceding)
            - left_starts
        ] = True
        order[~is_from_right], order[is_from_right] = order[~is_right], right_items
    return order

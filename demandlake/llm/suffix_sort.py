"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), for the text within a single task."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from demandlake.llm.arrays import GRAM_BYTES, differs_from_previous, byte_grams

# Adjacent buckets are refined together, in batches of about this many suffixes.
_SUFFIXES_AT_ONCE = 1 << 13
_COMPARE_CHUNK_BYTES = 1 << 19


def _in_shared_bucket(first: np.ndarray) -> np.ndarray:
    """Return a mask of the slots in buckets with multiple suffixes, given the mask of bucket starts ``first``."""
    return ~(first & np.append(first[1:], True))


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix positions, sorted by at least their first ``depth`` bytes, zero-padded past the end.

    Suffixes are first bucketed by their leading eight-byte gram, and each points to its bucket's first slot. A
    bucket with a common prefix of n bytes is then sorted by the pointers n positions later, as are the resulting
    sub-buckets, until each holds a single suffix or reaches ``depth``. Pointers are updated immediately, so later
    buckets that read them skip the bytes that have already been compared.
    """
    n = len(data)
    leading_grams = byte_grams(data)
    order = np.argsort(leading_grams)
    is_bucket_start = differs_from_previous(leading_grams[order])
    bucket_pointers = np.full(n + 1, -1, np.int32)
    bucket_pointers[order] = np.maximum.accumulate(np.arange(n) * is_bucket_start)
    prefix_lengths = np.full(n + 1, GRAM_BYTES, np.int32)

    def refine_buckets(slots: np.ndarray) -> np.ndarray:
        """Split the buckets in these slots, and return the slots that need further refinement."""
        suffixes = order[slots]
        offset = prefix_lengths[suffixes]
        next_positions = np.minimum(suffixes + offset, n)
        keys = (bucket_pointers[suffixes].astype(np.int64) << 32) + bucket_pointers[
            next_positions
        ]
        key_order = np.argsort(keys, kind="stable")
        suffixes = suffixes[key_order]
        sorted_depth = np.minimum(offset + prefix_lengths[next_positions], depth)[
            key_order
        ]
        is_sub_bucket_start = differs_from_previous(keys[key_order])
        order[slots] = suffixes
        bucket_pointers[suffixes] = np.maximum.accumulate(slots * is_sub_bucket_start)
        prefix_lengths[suffixes] = sorted_depth
        return slots[_in_shared_bucket(is_sub_bucket_start) & (sorted_depth < depth)]

    unsorted_slots = np.flatnonzero(_in_shared_bucket(is_bucket_start))
    bucket_starts = np.flatnonzero(is_bucket_start[unsorted_slots])
    for slots in np.split(
        unsorted_slots,
        bucket_starts[differs_from_previous(bucket_starts // _SUFFIXES_AT_ONCE)],
    ):
        while len(slots):
            slots = refine_buckets(slots)
    return order


def mark_repeated_windows(
    data: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Mark the eligible positions whose window of ``length`` bytes also occurs at another eligible position.

    Such positions are adjacent in the suffix array. Every eligible position must have at least ``length`` bytes left.
    """
    order = suffix_array(data, length)
    order = order[eligible[order]]
    is_repeated = np.zeros(len(data), bool)
    batch_size = _COMPARE_CHUNK_BYTES // length + 1
    for start in range(0, len(order) - 1, batch_size):
        positions = order[start : start + batch_size + 1]
        windows = sliding_window_view(data, length)[positions]
        matches_next = (windows[1:] == windows[:-1]).all(axis=1)
        is_repeated[positions[1:][matches_next]] = is_repeated[
            positions[:-1][matches_next]
        ] = True
    return is_repeated

"""Split texts into overlapping pieces, keyed so that identical windows always fall in pieces with the same key.

A window is the ``length`` bytes starting at a position. Its anchor is the minimum hash of the shorter n-grams inside
it (a minimizer, Roberts et al., 2004), which depends only on the window's content. Adjacent windows usually share
an anchor, and a piece is the text spanned by a run of such windows. A corpus can therefore be partitioned by anchor
while shuffling a few bytes per position instead of a full window.
"""

import numpy as np

from demandlake.llm.arrays import (
    GRAM_BYTES,
    differs_from_previous,
    expand_counts,
    byte_grams,
)

_WINDOWS_AT_ONCE = 1 << 15

# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def _gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` bytes by repeatedly combining the hashes of its halves."""
    span = min(width, GRAM_BYTES)
    hashes = byte_grams(data)[: len(data) - span + 1] >> np.uint64(
        8 * (GRAM_BYTES - span)
    )
    while step := min(span, width - span):
        hashes = _mix_hash(hashes[:-step]) + hashes[step:]
        span += step
    return _mix_hash(hashes).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while step := min(span, width - span):
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _find_anchor_runs(
    data: np.ndarray, boundaries: np.ndarray, length: int, n_grams: int
) -> np.ndarray:
    """Return rows of start, size, anchor and weight for runs of at most ``n_grams`` windows, split at boundaries."""
    hashes = _gram_hashes(data, length - n_grams + 1)
    anchors = _sliding_minimum(hashes, n_grams)
    is_run_start = differs_from_previous(anchors)
    is_run_start[boundaries] = True
    starts = np.flatnonzero(is_run_start)
    run_idx, split_idx = expand_counts(
        -(-np.diff(starts, append=len(anchors)) // n_grams)
    )
    starts = starts[run_idx] + split_idx * n_grams
    n_windows = np.diff(starts, append=len(anchors))
    # A duplicate window makes a run's text periodic, so its last window shares its first n-gram with an earlier one.
    matches_last = hashes[: len(anchors)] == np.repeat(
        hashes[starts + n_windows - 1], n_windows
    )
    weight = np.minimum(np.add.reduceat(matches_last, starts, dtype=np.int32), 2)
    return np.stack([starts, n_windows + length - 1, anchors[starts], weight])


def split_anchored_pieces(
    data: np.ndarray, offsets: np.ndarray, length: int, n_grams: int
) -> dict[str, np.ndarray]:
    """Split texts into pieces that cover every window exactly once, choosing anchors among ``n_grams`` n-grams.

    Returns each piece's ``text`` index, ``start`` offset in that text, ``size``, ``anchor`` and ``weight``: 2 if it
    may contain a duplicate window, else 1. A lower ``n_grams`` means longer n-grams, smaller pieces and rarer anchors.
    """
    boundaries = np.sort(np.concatenate([offsets, offsets - length + 1]))
    run_batches = [np.empty((4, 0), np.int64)]
    for batch_start in range(0, len(data) - length + 1, _WINDOWS_AT_ONCE):
        batch_end = min(batch_start + _WINDOWS_AT_ONCE, len(data) - length + 1)
        batch_boundaries = boundaries[
            slice(*np.searchsorted(boundaries, [batch_start, batch_end]))
        ]
        runs = _find_anchor_runs(
            data[batch_start : batch_end + length - 1],
            batch_boundaries - batch_start,
            length,
            n_grams,
        )
        runs[0] += batch_start
        run_batches.append(runs)
    start, size, anchor, weight = np.concatenate(run_batches, axis=1)
    text_idx = np.searchsorted(offsets, start, side="right") - 1
    within_one_text = start + size <= offsets[text_idx + 1]
    pieces = {
        "text": text_idx,
        "start": start - offsets[text_idx],
        "size": size,
        "anchor": anchor,
        "weight": weight,
    }
    return {name: values[within_one_text] for name, values in pieces.items()}

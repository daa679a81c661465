"""Run-length encoding of count columns, and intersection of two columns' runs."""

import numpy as np


def encode(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive end offset and value of each run of equal values. Values must be non-negative."""
    last_indices = np.flatnonzero(np.diff(column, append=-1))
    return last_indices + 1, column[last_indices]


def intersect_runs(
    ends_a: np.ndarray, ends_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both run indices and the length of each segment over which two equal-length columns are constant.

    The two sorted boundary lists are merged, so the cost scales with the number of runs rather than values.
    """
    merged = np.sort(np.concatenate([ends_a * 2, ends_b * 2 + 1]), kind="stable")
    from_b = merged & 1
    run_indices_b = np.cumsum(from_b) - from_b
    lengths = np.diff(merged >> 1, prepend=0)
    segments = np.flatnonzero(lengths)
    return (
        segments - run_indices_b[segments],
        run_indices_b[segments],
        lengths[segments],
    )

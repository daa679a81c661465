"""Utilities for fitting small models on bounded samples: sampling, L-BFGS optimization and logistic regression."""

from collections import deque
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.scratch import materialize


def sample_groups(
    df: DataFrame, group_col: Column, limits: Mapping[object, int], id_col: Column
) -> DataFrame:
    """Deterministically sample up to ``limits[g]`` rows from each group g, taking the lowest hashes of ``id_col``.

    Groups are counted first so that each shuffles only about twice its limit, regardless of its size.
    """
    group_sizes = dict(df.groupBy(group_col).count().collect())
    unit_hash = F.pmod(F.xxhash64(id_col), F.lit(1 << 52)) / (1 << 52)

    def sample_group(group, limit: int) -> DataFrame:
        return (
            df.where(
                (group_col == group)
                & (unit_hash < (2 * limit + 50) / group_sizes.get(group, 1))
            )
            .orderBy(unit_hash)
            .limit(limit)
        )

    return reduce(DataFrame.union, starmap(sample_group, limits.items()))


def sample_labelled_documents(
    keyed_docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``key`` and ``good`` for at most ``limit`` labelled documents, sampled from rows with a ``document_key``.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0). Other values and null ids are ignored. Multiple labels are
    resolved by majority vote, and ties are dropped. Texts that share an id are deduplicated to one.
    """
    votes = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("vote"))
    )
    majority_labels = votes.where("vote != 0.5").select(
        "doc_id", (F.col("vote") > 0.5).alias("good")
    )
    labelled = materialize(
        keyed_docs.groupBy("key.doc_id")
        .agg(F.min("key").alias("key"))
        .join(majority_labels, "doc_id")
    )
    return materialize(
        sample_groups(labelled, F.lit("all"), {"all": limit}, F.col("doc_id")).select(
            "key", "good"
        )
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int = 100,
):
    """Minimize a smooth convex function with L-BFGS. ``objective`` returns its value and gradient."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=10)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
        for step, grad_diff in history:
            direction = direction + step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )

        while (trial := objective(x + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if value - trial[0] <= 1e-9 * max(1, abs(value)):
            break
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x


@dataclass(frozen=True)
class SparseRows:
    """A matrix with a few ``dense`` columns followed by ``n_slots`` sparse columns in coordinate (COO) format."""

    dense: np.ndarray
    row: np.ndarray
    slot: np.ndarray
    value: np.ndarray
    n_slots: int

    # Makes numpy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.dense), self.dense.shape[1] + self.n_slots

    def __matmul__(self, coefficients: np.ndarray) -> np.ndarray:
        dense_coefs, sparse_coefs = np.split(coefficients, [self.dense.shape[1]])
        return self.dense @ dense_coefs + np.bincount(
            self.row, self.value * sparse_coefs[self.slot], len(self.dense)
        )

    def __rmatmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.append(
            weights @ self.dense,
            np.bincount(self.slot, self.value * weights[self.row], self.n_slots),
        )


def fit_logistic(
    features: np.ndarray | SparseRows,
    targets: np.ndarray,
    weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit L2-regularized logistic coefficients (intercept last) to targets in [0, 1]. Empty input returns zeros."""

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients[:-1] + coefficients[-1]
        loss = (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + penalty * (coefficients @ coefficients) / 2
        )
        errors = weights * (sigmoid(logits) - targets)
        return loss, np.append(errors @ features, errors.sum()) + penalty * coefficients

    return minimize(loss_and_gradient, np.zeros(features.shape[1] + 1))


def fit_sparse_logistic(
    features: SparseRows, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Run ``fit_logistic`` with centred dense columns. Cost scales with the active slots; unused slots get 0."""
    dense_means = features.dense.sum(axis=0) / max(len(features.dense), 1)
    active_slots, remapped_slots = np.unique(features.slot, return_inverse=True)
    compacted = SparseRows(
        features.dense - dense_means,
        features.row,
        remapped_slots,
        features.value,
        len(active_slots),
    )
    dense_coefs, active_coefs, intercept = np.split(
        fit_logistic(compacted, targets, weights, penalty), [len(dense_means), -1]
    )
    sparse_coefs = np.zeros(features.n_slots)
    sparse_coefs[active_slots] = active_coefs
    return np.concatenate(
        [dense_coefs, sparse_coefs, intercept - dense_means @ dense_coefs]
    )

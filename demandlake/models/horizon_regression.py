"""One linear regression per forecast horizon, trained with early stopping on the validation error.

Each round is a conjugate-gradient step. Early steps fit the strong effects and later ones fit noise, so early stopping
regularizes the model without a penalty to tune. Both the steps and the validation error are computed from Gram
matrices, so Spark scans the examples once, regardless of the number of horizons and rounds.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.functions.matrices import as_list_array, as_matrix, sum_over_batches
from demandlake.models.origins import WindowLayout
from demandlake.models.training import find_best_round

# A variance below this fraction of the mean square is treated as floating-point error.
CONSTANT_TOLERANCE = 1e-11


class HorizonModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a ``prediction`` column to rows that have a 1-based ``horizon`` and its ``inputs``."""

    coefficients = Param(
        Params._dummy(),
        "coefficients",
        "for each horizon, one per input and then the intercept",
    )
    validation_errors = Param(
        Params._dummy(), "validation_errors", "the validation error after each round"
    )
    kept_round = Param(
        Params._dummy(),
        "kept_round",
        "the round with the lowest validation error, from 1",
    )

    def rounds(self) -> list[tuple[int, float, bool]]:
        """Return each round's number, its validation error, and whether it was selected as the best."""
        errors = self.getOrDefault(self.validation_errors)
        best_round = self.getOrDefault(self.kept_round)
        return [
            (round_no, error, round_no == best_round)
            for round_no, error in enumerate(errors, 1)
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        # Spark constant-folds the split and cast during planning, so these strings are not parsed per row.
        literals = [
            F.lit(" ".join(map(repr, coefs)))
            for coefs in self.getOrDefault(self.coefficients)
        ]
        coefs_by_horizon = F.array(
            [F.split(literal, " ").cast("array<double>") for literal in literals]
        )
        terms = F.zip_with(
            F.array_append("inputs", 1.0),
            coefs_by_horizon[F.col("horizon") - 1],
            lambda x, w: x * w,
        )
        return df.withColumn(
            "prediction", F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        )


def compute_gram_matrices(
    daily_df: DataFrame, layout: WindowLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted training and validation Gram matrices of lag features, ``own``, intercept and ``label``.

    ``daily_df`` must be sorted by ``layout.in_order``; rows with a non-null ``weight`` are examples. Each day appears
    in many lookback windows, so the lag features are only assembled here, one batch at a time.
    """
    lag_offsets = np.arange(layout.past_days)
    day_width = layout.day_width

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step_buffer = np.zeros((len(lag_offsets), day_width))
        for batch in filter(len, batches):
            # Row 0 is zero padding for days before the start of a series.
            step_buffer = np.vstack(
                [
                    np.zeros(day_width),
                    step_buffer[-len(lag_offsets) :],
                    as_matrix(batch["step"]),
                ]
            )
            row_indices = np.flatnonzero(batch["weight"].is_valid())
            if len(row_indices):
                examples = batch.take(row_indices)
                lag_indices = (
                    row_indices[:, None] + len(lag_offsets) - lag_offsets
                ) * (lag_offsets < examples["n_before"].to_numpy()[:, None])
                lag_features = step_buffer[lag_indices].reshape(len(row_indices), -1)
                day_features = as_matrix(examples["own"])
                values = np.column_stack(
                    [
                        lag_features,
                        day_features,
                        np.ones(len(row_indices)),
                        examples["label"].to_numpy(),
                    ]
                )
                yield examples.append_column("values", as_list_array(values))

    def compute_batch_grams(batch: pa.RecordBatch) -> np.ndarray:
        weighted_rows = (
            as_matrix(batch["values"]) * np.sqrt(batch["weight"].to_numpy())[:, None]
        )
        is_validation = batch["is_validation"].to_numpy(zero_copy_only=False)
        return np.stack(
            [
                split.T @ split
                for split in (
                    weighted_rows[~is_validation],
                    weighted_rows[is_validation],
                )
            ]
        )

    inputs_df = daily_df.select(
        "step", "n_before", "own", "label", "weight", "is_validation"
    )
    return tuple(
        sum_over_batches(
            inputs_df,
            compute_batch_grams,
            (2, layout.width + 2, layout.width + 2),
            build_examples,
        )
    )


def _split_moments_by_horizon(
    gram: np.ndarray, input_indices: np.ndarray
) -> np.ndarray:
    """Return each horizon's second-moment matrix, restricted to its inputs, the intercept and the label."""
    horizon_indices = [np.append(indices, [-2, -1]) for indices in input_indices]
    return (
        np.stack([gram[np.ix_(indices, indices)] for indices in horizon_indices])
        / gram[-2, -2]
    )


def _iter_conjugate_gradient(
    moments: np.ndarray, feature_weights: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one horizon's coefficients after each conjugate-gradient step on standardized inputs, indefinitely."""
    means = moments[-2]
    covariance = moments - np.outer(means, means)
    variances = np.diag(covariance)[:-2]
    has_variance = variances > CONSTANT_TOLERANCE * np.diag(moments)[:-2]
    scales = (
        has_variance * feature_weights / np.sqrt(np.where(has_variance, variances, 1))
    )
    scaled_covariance = covariance[:-2, :-2] * np.outer(scales, scales)
    solution = np.zeros(len(scales))
    residual = direction = covariance[-1, :-2] * scales
    while True:
        matvec = scaled_covariance @ direction
        if direction @ matvec > CONSTANT_TOLERANCE**2:
            step_size = (residual @ residual) / (direction @ matvec)
            solution = solution + step_size * direction
            new_residual = residual - step_size * matvec
            residual, direction = (
                new_residual,
                new_residual
                + (new_residual @ new_residual) / (residual @ residual) * direction,
            )
        yield np.append(solution * scales, means[-1] - (solution * scales) @ means[:-2])


def _iter_round_coefficients(
    gram: np.ndarray, input_indices: np.ndarray, feature_weights: np.ndarray
) -> Iterator[np.ndarray]:
    return map(
        np.stack,
        zip(
            *(
                _iter_conjugate_gradient(moments, feature_weights)
                for moments in _split_moments_by_horizon(gram, input_indices)
            )
        ),
    )


def train_with_early_stopping(
    train_gram: np.ndarray,
    validation_gram: np.ndarray,
    input_indices: np.ndarray,
    feature_weights: np.ndarray,
    patience: int,
    max_rounds: int,
    refit: bool = False,
) -> HorizonModel | None:
    """Train until the weighted validation MSE, averaged over all horizons, has not improved for ``patience`` rounds.

    Returns the best round's model or, with ``refit``, one retrained for that many rounds on both Gram matrices.
    ``input_indices`` lists each horizon's inputs. Returns None if the training or validation split is empty.
    """
    if not (train_gram[-2, -2] and validation_gram[-2, -2]):
        return None
    validation_moments = _split_moments_by_horizon(validation_gram, input_indices)
    errors = []

    def evaluate_round(coefficients: np.ndarray) -> float:
        residual_coefs = np.column_stack([coefficients, -np.ones(len(input_indices))])
        errors.append(
            round(
                float(
                    np.einsum(
                        "hi,hij,hj->h",
                        residual_coefs,
                        validation_moments,
                        residual_coefs,
                    ).mean()
                ),
                9,
            )
        )
        return errors[-1]

    best_round = find_best_round(
        map(
            evaluate_round,
            islice(
                _iter_round_coefficients(train_gram, input_indices, feature_weights),
                max_rounds,
            ),
        ),
        patience,
    )
    best_coefs = next(
        islice(
            _iter_round_coefficients(
                train_gram + validation_gram if refit else train_gram,
                input_indices,
                feature_weights,
            ),
            best_round - 1,
            None,
        )
    )
    return HorizonModel()._set(
        coefficients=best_coefs.tolist(),
        validation_errors=errors,
        kept_round=best_round,
    )

"""A Gaussian mixture with regularized covariances, for data with binary indicator features.

Many indicators are constant within a cluster, so its covariance is singular. MLlib's mixture has no regularization,
accepts no initial model and multiplies raw densities, so on such data it fails or assigns every row to one component.
Here expectation-maximization is initialized from k-means and computes densities in log space. Each iteration is one
Spark pass that sums the components' moments.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.functions.matrices import as_matrix, sum_over_batches
from demandlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Regularization added to every variance.
VARIANCE_FLOOR = 1e-6

# A variance below this fraction of the mean square is rounding noise.
ROUNDING_TOLERANCE = 1e-12

# A column is collinear if the preceding columns explain all but this fraction of its mean square.
COLLINEARITY_TOLERANCE = 1e-10

# The fit has converged when an iteration improves the log-likelihood by less than this per row.
TOLERANCE_PER_ROW = 1e-3
MAX_ITERATIONS = 500


def find_independent_columns(moments: np.ndarray) -> np.ndarray:
    """Return the indices of columns that are neither constant nor a linear combination of earlier columns.

    ``moments`` is the Gram matrix of the data with a column of ones appended. Dropping dependent columns, such as the
    last indicator of a one-hot group, loses no information.
    """
    means = moments[-1, :-1] / moments[-1, -1]
    second_moments = moments[:-1, :-1] / moments[-1, -1]
    residual_cov = second_moments - np.outer(means, means)
    independent = []
    for i in range(len(means)):
        if residual_cov[i, i] > COLLINEARITY_TOLERANCE * second_moments[i, i]:
            residual_cov = (
                residual_cov
                - np.outer(residual_cov[i], residual_cov[i]) / residual_cov[i, i]
            )
            independent.append(i)
    return np.array(independent, int)


@dataclass(frozen=True)
class Mixture:
    """Each component's mixing weight, and its mean and covariance over the selected ``columns`` of a vector."""

    columns: np.ndarray
    shares: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray, columns: np.ndarray) -> "Mixture":
        """Build from each component's weighted Gram matrix (column of ones last). Empty components stay empty."""
        counts = np.maximum(moments[:, -1, -1], np.finfo(float).tiny)
        means = moments[:, -1, columns] / counts[:, None]
        second_moments = moments[:, columns[:, None], columns] / counts[:, None, None]
        ridge = np.eye(len(columns)) * (
            VARIANCE_FLOOR + ROUNDING_TOLERANCE * second_moments
        )
        return cls(
            columns,
            counts / counts.sum(),
            means,
            second_moments - means[:, :, None] * means[:, None] + ridge,
        )

    def log_densities(self, points: np.ndarray) -> np.ndarray:
        """Return log(mixing weight * density) for each point and component."""
        points, log_probs = points[:, self.columns], []
        for weight, mean, chol in zip(
            self.shares, self.means, np.linalg.cholesky(self.covariances)
        ):
            sq_distances = (((points - mean) @ np.linalg.inv(chol).T) ** 2).sum(axis=1)
            log_probs.append(
                np.log(weight)
                - np.log(np.diag(chol) * math.sqrt(2 * math.pi)).sum()
                - sq_distances / 2
            )
        return np.column_stack(log_probs)

    def likeliest(self, points: Column) -> Column:
        """Return the index of the most probable component for each point."""

        def predict_component(arrays: pa.Array) -> pa.Array:
            return pa.array(
                self.log_densities(as_matrix(arrays)).argmax(axis=1), pa.int32()
            )

        return F.arrow_udf(predict_component, "int")(points)


def _run_e_step(
    df: DataFrame, log_prob_fn: Callable, n_components: int, n_features: int
) -> tuple[np.ndarray, float]:
    """Return each component's responsibility-weighted moments and the mean log-likelihood under ``log_prob_fn``."""
    shape = (n_components, n_features + 1, n_features + 1)

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        points = as_matrix(batch[0])
        log_probs = log_prob_fn(points)
        log_norm = np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
        points = np.column_stack([points, np.ones(len(points))])
        return np.append(
            [points.T * weights @ points for weights in np.exp(log_probs - log_norm).T],
            log_norm.sum(),
        )

    sums = sum_over_batches(df, compute_batch_stats, (math.prod(shape) + 1,))
    moments = sums[:-1].reshape(shape)
    return moments, sums[-1] / moments[:, -1, -1].sum()


def fit_mixture(
    df: DataFrame, centroids: np.ndarray, max_steps: int = MAX_ITERATIONS
) -> Mixture:
    """Fit a mixture to a non-empty column of arrays, initially assigning each row to its nearest centroid.

    Raises ``ArithmeticError`` if the fit does not converge within ``max_steps`` iterations.
    """

    def assign_to_nearest(points: np.ndarray) -> np.ndarray:
        labels = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
        return np.where(labels[:, None] == np.arange(len(centroids)), 0, -np.inf)

    moments = _run_e_step(df, assign_to_nearest, *centroids.shape)[0]
    log_lik = -math.inf
    columns = find_independent_columns(moments.sum(axis=0))
    for _ in range(max_steps):
        prev_log_lik = log_lik
        moments, log_lik = _run_e_step(
            df, Mixture.from_moments(moments, columns).log_densities, *centroids.shape
        )
        if log_lik - prev_log_lik < TOLERANCE_PER_ROW:
            return Mixture.from_moments(moments, columns)
    raise ArithmeticError(f"the mixture has not converged in {max_steps} steps")

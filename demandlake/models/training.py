"""Training utilities: deterministic partitioning for MLlib, and early stopping."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

# Number of tasks for a moderately sized fit. Like the seed, it affects the fitted model.
TASKS_CONFIG_KEY = "spark.demandlake.training.tasks"
DEFAULT_TASKS = 8

# An iterative fit launches a job per iteration, so small datasets should use few tasks.
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 500_000

# The block solver fails if there are fewer distinct rows than centroids.
K_MEANS_SOLVER = "row"


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition and sort by ``keys``, using a partition count that is independent of cluster size.

    MLlib draws random numbers per partition, row by row. A seed needs a fixed layout to reproduce the
    same model regardless of cluster, input order and task retries.
    """
    configured = int(df.sparkSession.conf.get(TASKS_CONFIG_KEY, str(DEFAULT_TASKS)))
    n_partitions = max(
        2,
        min(configured, math.ceil(n_rows / MIN_ROWS_PER_TASK)),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def find_best_round(errors: Iterable[float], patience: int) -> int:
    """Return the 1-based round with the lowest error, stopping early after ``patience`` rounds without improvement."""
    best_round, best_error = 0, math.inf
    for round_no, error in enumerate(errors, 1):
        # Round the error because its last digits depend on task completion order.
        if round(error, 9) < best_error:
            best_round, best_error = round_no, round(error, 9)
        elif round_no - best_round >= patience:
            break
    return best_round

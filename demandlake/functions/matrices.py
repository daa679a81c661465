"""Convert between array columns and NumPy matrices within a task, and sum small statistics across partitions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandlake.session import register_pickle_by_value

register_pickle_by_value(__name__)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def sum_over_batches(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    preprocess: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> np.ndarray:
    """Sum a fixed-``shape`` statistic over all batches. A shuffle merges partial sums, so only the total is collected.

    ``preprocess`` transforms each partition's batches, in order, before ``statistic`` is applied.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = sum(map(statistic, preprocess(batches)), np.zeros(shape)).ravel()
        indices = np.flatnonzero(values)
        yield pa.record_batch({"place": indices, "value": values[indices]})

    sums = (
        df.mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total

"""Intermediate tables, materialized in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from demandlake import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.demandlake.output.dir"

_run_folders: dict[tuple[str, str | None], str] = {}
_lock = threading.Lock()
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)
_stored: WeakSet[DataFrame] = WeakSet()


def _get_run_folder(spark: SparkSession) -> str:
    """Return this application's folder under the checkpoint directory, creating it on first use."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    key = (sc.applicationId, checkpoint_dir)
    with _lock:
        if key not in _run_folders:
            parent = checkpoint_dir or tempfile.gettempdir()
            folder = f"{parent.rstrip('/')}/demandlake-{uuid.uuid4().hex}"
            files.make_session_folder(spark, folder)
            _run_folders[key] = folder
        return _run_folders[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, deleted when the enclosing scratch scope or the application ends."""
    return (
        f"{_scoped_folder.get() or _get_run_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


def output_path(spark: SparkSession, label: str) -> str:
    """Return a built-in job's output folder under the configured root, falling back to a ``scratch_path``."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    return f"{root.rstrip('/')}/{label}" if root else scratch_path(spark, label)


@contextmanager
def _use_scratch_folder(folder: str) -> Iterator[None]:
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this block's intermediate tables on exit, so they don't accumulate in jobs and streams."""
    folder = scratch_path(spark, "block")
    with files.temporary_folder(spark, folder), _use_scratch_folder(folder):
        yield


class CheckpointChain:
    """Checkpoints for an iterative computation in which each step depends only on the previous result.

    A step's intermediate tables are deleted when it finishes, and its result when the next step finishes.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._remove_last = lambda: None

    def store(self, step: Callable[[], DataFrame]) -> DataFrame:
        folder = scratch_path(self._spark, "relay")
        cleanup = files.make_removable_folder(self._spark, folder)
        with short_lived_scratch(self._spark):
            step_df = step().select("*")
            with _use_scratch_folder(folder):
                materialized_df = materialize(step_df)
        self._remove_last()
        self._remove_last = cleanup
        return materialized_df


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back. An already materialized DataFrame is returned as is.

    This truncates the lineage and, unlike caching, survives executor loss. Downstream steps also get column
    pruning and accurate size statistics for join planning. ``compression`` overrides the session's codec.
    """
    if rows in _stored:
        return rows
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _stored.add(materialized_df)
    return materialized_df


def materialize_splits(
    rows: DataFrame, column: str, values: Sequence[str]
) -> dict[str, DataFrame]:
    """Materialize ``rows`` in one pass, partitioned by ``column``, and return a DataFrame for each of ``values``.

    Each split has its own size statistics. The values must not need escaping in a partition path.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "steps")
    schema = rows.drop(column).schema
    rows.write.partitionBy(column).parquet(path)

    def read_split(folder: str) -> DataFrame:
        if files.exists(spark, folder):
            return spark.read.schema(schema).parquet(folder)
        return materialize(rows.drop(column).limit(0))

    return {value: read_split(f"{path}/{column}={value}") for value in values}

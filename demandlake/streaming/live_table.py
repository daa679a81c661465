"""Base class and shared helpers for live tables.

Lines can arrive weeks late and must never be dropped, so a watermark cannot be used to evict streaming state.
Running totals are therefore kept in the stored table itself, and each batch writes only its deltas.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandlake.schemas import TRANSACTION_SCHEMA, to_ddl
from demandlake.scratch import short_lived_scratch
from demandlake.sources.stored_table import PartitionLayout, Load, StoredTable


class LiveTable(ABC):
    """A result table stored in ``folder`` and updated incrementally with each load of transactions."""

    columns: Sequence[str] = tuple(TRANSACTION_SCHEMA)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def apply(self, transactions: DataFrame, load_id: Load) -> None:
        """Apply one load idempotently, reading only the columns listed in ``columns``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed load."""

    def follow(
        self, landing_dir: str, files_per_batch: int = 1000, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that applies the Parquet files arriving under ``landing_dir``.

        The query triggers every ``interval``, or processes all available files and stops if no interval is given.
        The checkpoint is stored alongside the table, so a new call resumes where the previous one stopped.
        """
        reader = self.spark.readStream.schema(to_ddl(TRANSACTION_SCHEMA)).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return (
            reader.parquet(landing_dir, recursiveFileLookup=True)
            .select(*self.columns)
            .writeStream.foreachBatch(self._apply_batch)
            .option("checkpointLocation", f"{self.folder}/_stream")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.spark):
            self.apply(batch_df, Load("stream", batch_id))

    def catch_up(self, landing_dir: str, files_per_batch: int = 1000) -> DataFrame:
        """Process all available files and return the result."""
        self.follow(landing_dir, files_per_batch).awaitTermination()
        return self.read()


def make_additive_merge(*measures: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Build a merge function that sums ``measures`` over existing rows and deltas, grouped by the other columns."""

    def merge(existing_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        keys = [name for name in deltas_df.columns if name not in measures]
        combined_df = existing_df.select(*deltas_df.columns).union(deltas_df)
        return combined_df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in measures]
        )

    return merge


class RunningTotals:
    """Running sums by key. Each load appends only its deltas, which are summed on read and during compaction."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        measures: Sequence[str],
        layout: PartitionLayout,
    ):
        self._table = StoredTable(
            spark, path, f"{keys}, {to_ddl(dict.fromkeys(measures, 'bigint'))}", layout
        )
        self._add_up = make_additive_merge(*measures)

    def add(self, load_id: Load, deltas_df: DataFrame) -> None:
        self._table.append(load_id, deltas_df, self._add_up)

    def read(self) -> DataFrame:
        deltas_df = self._table.read()
        return self._add_up(deltas_df, deltas_df.limit(0))

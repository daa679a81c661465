"""A versioned Parquet table with incremental, exactly-once loads.

Each load writes a new run folder with either its appended rows or the partitions it rewrites, then commits a JSON
manifest listing the active files and applied loads. Readers see the previous version until the commit, so a load
can fail at any point and be retried. Files are never modified or deleted. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake import files
from demandlake.session import default_setting
from demandlake.sources.sinks import new_run_id

PERIODS = ("day", "week", "month")

# Once a partition spans this many runs, the next append compacts the small ones.
MAX_APPENDS = 32

# Bulk rows are written without a shuffle if the output files would average at least this many rows.
MIN_ROWS_PER_FILE = 5_000

# Parquet split size for bulk writes. Each task sorts its rows by partition, so a split must fit in memory.
BULK_SPLIT_SIZE = "32m"


class Load(NamedTuple):
    """Idempotency key for a load. A source with many loads, such as a stream, uses increasing numbers."""

    source: str
    number: int = 0


class PartitionLayout(NamedTuple):
    """A table's partitioning scheme, fixed by its first load."""

    name: str
    part: Column


def partition_by_period(date_col: Column, period: str) -> PartitionLayout:
    """Partition by time period, so a load rewrites only recent partitions. Use shorter periods for large fleets."""
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; choose from {', '.join(PERIODS)}")
    period_start = date_col if period == "day" else F.trunc(date_col, period)
    return PartitionLayout(
        f"by {period}",
        F.coalesce(F.date_format(period_start, "yyyyMMdd"), F.lit("undated")),
    )


def partition_by_hash(key: str, n_parts: int) -> PartitionLayout:
    return PartitionLayout(
        f"in {n_parts} parts by {key}",
        F.pmod(F.xxhash64(key), F.lit(n_parts)).cast("string"),
    )


def single_partition() -> PartitionLayout:
    return PartitionLayout("in one part", F.lit("all"))


def _read_state(spark: SparkSession, path: str, version: int) -> dict:
    return json.loads(files.read_text(spark, f"{path}/_versions/{version:012d}"))


def _latest_version(spark: SparkSession, path: str) -> int:
    return max(
        (
            int(name)
            for name in files.list_folder(spark, f"{path}/_versions")
            if name.isdigit()
        ),
        default=0,
    )


def _read_runs(
    spark: SparkSession, path: str, schema: str, parts: Mapping[str, list[str]]
) -> DataFrame:
    folders = [
        f"{path}/{run}/part={part}" for part, runs in parts.items() for run in runs
    ]
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders)


def read_stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from a stored table's latest version, regardless of its partition layout."""
    if not (version := _latest_version(spark, path)):
        raise FileNotFoundError(f"{path} is not a stored table")
    return _read_runs(spark, path, schema, _read_state(spark, path, version)["parts"])


class StoredTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: str, layout: PartitionLayout
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.layout = layout
        self._version = 0

    def _state(self) -> dict:
        """Return the latest manifest. Versions are listed only once; later calls probe for newer ones by number."""
        version = self._version or _latest_version(self.spark, self.path)
        while files.exists(self.spark, f"{self.path}/_versions/{version + 1:012d}"):
            version += 1
        if not version:
            return {"version": 0, "layout": self.layout.name, "loads": {}, "parts": {}}
        self._version, state = version, _read_state(self.spark, self.path, version)
        if state["layout"] != self.layout.name:
            raise ValueError(
                f"{self.path} is stored {state['layout']}, not {self.layout.name}"
            )
        return state

    def has(self, load_id: Load) -> bool:
        return self._state()["loads"].get(load_id.source, -1) >= load_id.number

    def is_new(self) -> bool:
        return not self._state()["version"]

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        return [part for (part,) in rows.select(self.layout.part).distinct().collect()]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the latest version, optionally restricted to the given partitions."""
        part_runs = self._state()["parts"]
        return self._read(
            part_runs
            if parts is None
            else {part: part_runs.get(part, []) for part in parts}
        )

    def _read(self, parts: Mapping[str, list[str]]) -> DataFrame:
        return _read_runs(self.spark, self.path, self.schema, parts)

    def unused_folders(self) -> list[str]:
        """List folders of superseded or uncommitted loads. They are safe to delete while the table is not in use."""
        active_runs = {run for runs in self._state()["parts"].values() for run in runs}
        runs = [
            name
            for name in files.list_folder(self.spark, self.path)
            if not name.startswith("_")
        ]
        return [f"{self.path}/{run}" for run in runs if run not in active_runs]

    def create(
        self, loads: Sequence[Load], rows: DataFrame, bulk: DataFrame | None = None
    ) -> None:
        """Initialize a new table with ``rows`` and ``bulk`` (see ``append``), the combined result of ``loads``."""
        if not self.is_new():
            raise FileExistsError(f"{self.path} has been loaded before")
        self._commit(loads, rows, {}, bulk)

    def append(
        self,
        load_id: Load,
        rows: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame] = DataFrame.unionByName,
        bulk: DataFrame | None = None,
    ) -> None:
        """Append ``rows``, periodically compacting small runs with ``merge(existing, rows)`` to limit the file count.

        ``bulk`` holds extra rows that are cheap to scan twice and need no merging. Large volumes skip the shuffle.
        """
        fragmented_parts = {
            part: runs
            for part, runs in self._state()["parts"].items()
            if len(runs) >= MAX_APPENDS
        }
        small_runs = {
            part: self._small_runs(part, runs)
            for part, runs in fragmented_parts.items()
        }
        self._commit(
            [load_id],
            merge(self._read(small_runs), rows) if small_runs else rows,
            small_runs,
            bulk,
        )

    def _small_runs(self, part: str, runs: list[str]) -> list[str]:
        """Select runs to compact: the two smallest, then each next run that is no larger than the total so far.

        A large run is therefore rewritten only when its data doubles, which keeps write amplification low.
        """
        by_size = sorted(
            (files.get_size_bytes(self.spark, f"{self.path}/{run}/part={part}"), run)
            for run in runs
        )
        selected_runs, total_size = [], 0
        for size, run in by_size:
            if len(selected_runs) < 2 or size <= total_size:
                selected_runs.append(run)
                total_size += size
        return selected_runs

    def replace(
        self,
        load_id: Load,
        parts: list[str],
        rows: DataFrame,
        bulk: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions in ``parts`` with ``rows`` and ``bulk`` (see ``append``)."""
        self._commit(
            [load_id],
            rows,
            {
                part: runs
                for part, runs in self._state()["parts"].items()
                if part in parts
            },
            bulk,
        )

    def _fills_files(self, bulk: DataFrame) -> bool:
        keys_df = bulk.select(
            F.spark_partition_id().alias("task"), self.layout.part.alias("part")
        )
        return (
            keys_df.groupBy("task", "part").count().agg(F.avg("count")).first()[0] or 0
        ) >= MIN_ROWS_PER_FILE

    def _write(self, folder: str, rows: DataFrame, bulk: DataFrame | None) -> None:
        def rebalance(df: DataFrame) -> DataFrame:
            return df.withColumn("part", self.layout.part).hint("rebalance", "part")

        if bulk is None:
            rebalance(rows).write.partitionBy("part").parquet(folder)
            return
        with default_setting(
            bulk.sparkSession, "spark.sql.files.maxPartitionBytes", BULK_SPLIT_SIZE
        ):
            if self._fills_files(bulk):
                output_df = bulk.withColumn("part", self.layout.part).unionByName(
                    rebalance(rows)
                )
            else:
                output_df = rebalance(bulk.unionByName(rows))
            output_df.write.partitionBy("part").parquet(folder)

    def _commit(
        self,
        loads: Sequence[Load],
        rows: DataFrame,
        replaced_runs: Mapping[str, list[str]],
        bulk: DataFrame | None,
    ) -> None:
        if all(map(self.has, loads)):
            return
        state, run = self._state(), new_run_id()
        self._write(f"{self.path}/{run}", rows, bulk)

        parts = {
            part: sorted(set(runs) - set(replaced_runs.get(part, [])))
            for part, runs in state["parts"].items()
        }
        for name in files.list_folder(self.spark, f"{self.path}/{run}"):
            if name.startswith("part="):
                parts.setdefault(name.removeprefix("part="), []).append(run)
        state.update(
            version=state["version"] + 1,
            loads=state["loads"] | dict(loads),
            parts=parts,
        )
        staging_path = f"{self.path}/{run}/_version"
        files.write_text(self.spark, staging_path, json.dumps(state))
        files.move(
            self.spark, staging_path, f"{self.path}/_versions/{state['version']:012d}"
        )

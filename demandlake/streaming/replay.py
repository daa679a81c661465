"""Backfill a live table by replaying historical transactions in arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake import files
from demandlake.scratch import scratch_path
from demandlake.sources.stored_table import Load
from demandlake.streaming.live_table import LiveTable

N_LOADS = 3


def build_arrival_filters(transactions: DataFrame, n_loads: int) -> list[Column]:
    """Return filters on ``received_at`` that split the rows into consecutive loads of roughly equal size."""
    quantiles = F.percentile_approx(
        "received_at", [n / n_loads for n in range(1, n_loads + 1)], 100
    )
    cutoffs = transactions.agg(quantiles.cast("array<string>")).first()[0] or []
    after_cutoffs = [
        F.col("received_at") > F.lit(cutoff).cast("timestamp_ntz")
        for cutoff in cutoffs[:-1]
    ]
    return [
        after_start & ~after_end
        for after_start, after_end in zip(
            [F.lit(True), *after_cutoffs], [*after_cutoffs, F.lit(False)]
        )
    ]


def replay_in_loads(
    transactions: DataFrame, table: LiveTable, n_loads: int = N_LOADS
) -> DataFrame:
    """Backfill a new table by applying the history as incremental loads."""
    for load_number, load_filter in enumerate(
        build_arrival_filters(transactions, n_loads)
    ):
        table.apply(transactions.where(load_filter), Load("replay", load_number))
    return table.read()


def replay_as_stream(
    transactions: DataFrame, table: LiveTable, n_batches: int = N_LOADS
) -> DataFrame:
    """Backfill a new table by staging the history as files and streaming it in at least ``n_batches`` micro-batches."""
    spark = transactions.sparkSession
    landing_path = scratch_path(spark, "landing")
    history = transactions.select(*table.columns)
    for load_number, load_filter in enumerate(
        build_arrival_filters(transactions, n_batches), 1
    ):
        transactions.where(load_filter).select(*table.columns).write.parquet(
            f"{landing_path}/load={load_number}"
        )
    n_files = len(
        files.input_files(spark.read.schema(history.schema).parquet(landing_path))
    )
    return table.catch_up(landing_path, max(1, n_files // n_batches))

"""Running hourly and daily demand. Late-arriving lines count toward the hour or day of the sale (event time)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.exact import cents_to_euros, total_cents
from demandlake.operators.series import aggregate_daily_sales, aggregate_hourly_sales
from demandlake.schemas import SERIES_KEYS
from demandlake.sources.stored_table import Load, StoredTable, partition_by_period
from demandlake.streaming.live_table import LiveTable, RunningTotals


class HourlyDemand(LiveTable):
    """Units and revenue per series and clock hour. Revenue is stored in cents to keep sums exact across batches."""

    columns = (*SERIES_KEYS, "sold_at", "total_count", "total_sum_euro")

    def __init__(self, spark: SparkSession, folder: str, period: str = "month"):
        super().__init__(spark, folder)
        key_schema = "device_name string, barcode string, hour_start timestamp_ntz"
        layout = partition_by_period(F.to_date("hour_start"), period)
        self._hours = RunningTotals(
            spark, f"{folder}/hours", key_schema, ["units", "cents"], layout
        )

    def apply(self, transactions: DataFrame, load_id: Load) -> None:
        self._hours.add(
            load_id, aggregate_hourly_sales(transactions, total_cents().alias("cents"))
        )

    def read(self) -> DataFrame:
        return (
            self._hours.read()
            .withColumn("revenue", cents_to_euros("cents"))
            .drop("cents")
        )


class DailyDemand(LiveTable):
    """Units, line count and latest arrival time per series and day.

    Each load appends only its own partial aggregates, which are merged on read and during compaction.
    """

    columns = (*SERIES_KEYS, "sold_at", "received_at", "total_count")

    def __init__(self, spark: SparkSession, folder: str, period: str = "month"):
        super().__init__(spark, folder)
        schema = (
            "device_name string, barcode string, sale_day date, "
            "units bigint, n_lines bigint, last_received_at timestamp_ntz"
        )
        self._days = StoredTable(
            spark,
            f"{folder}/days",
            schema,
            partition_by_period(F.col("sale_day"), period),
        )

    def apply(self, transactions: DataFrame, load_id: Load) -> None:
        measures = [
            F.count("*").alias("n_lines"),
            F.max("received_at").alias("last_received_at"),
        ]
        self._days.append(
            load_id, aggregate_daily_sales(transactions, *measures), self._merge
        )

    @staticmethod
    def _merge(existing_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        grouped = existing_df.unionByName(deltas_df).groupBy(*SERIES_KEYS, "sale_day")
        return grouped.agg(
            F.sum("units").alias("units"),
            F.sum("n_lines").alias("n_lines"),
            F.max("last_received_at").alias("last_received_at"),
        )

    def read(self) -> DataFrame:
        deltas_df = self._days.read()
        return self._merge(deltas_df, deltas_df.limit(0))

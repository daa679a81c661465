"""Queries that backfill the live tables from the stored transactions."""

from pyspark.sql import DataFrame, SparkSession

from demandlake.scratch import scratch_path
from demandlake.sources.tables import read_table, read_transactions
from demandlake.streaming.bundles import BundleCounts
from demandlake.streaming.demand import DailyDemand, HourlyDemand
from demandlake.streaming.lines import PreparedLines
from demandlake.streaming.monitor import ForecastMonitor
from demandlake.streaming.prices import PriceShares
from demandlake.streaming.replay import replay_as_stream, replay_in_loads


def stream_prepared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate order lines, regardless of how late they arrive."""
    table = PreparedLines(
        spark,
        scratch_path(spark, "lines"),
        read_table(spark, data_dir, "device_name_rules"),
    )
    return replay_as_stream(read_transactions(spark, data_dir), table)


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue per cabinet, product and hour, including late-arriving lines."""
    table = HourlyDemand(spark, scratch_path(spark, "hourly"))
    return replay_as_stream(read_transactions(spark, data_dir), table)


def stream_bundle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per bundle, handling orders whose lines span multiple micro-batches."""
    table = BundleCounts(spark, scratch_path(spark, "bundles"))
    return replay_as_stream(read_transactions(spark, data_dir), table)


def stream_price_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand and revenue share per price for products sold at multiple prices."""
    table = PriceShares(spark, scratch_path(spark, "prices"))
    return replay_as_stream(read_transactions(spark, data_dir), table)


def stream_forecast_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incoming sales with logged forecasts per model, cabinet and week."""
    table = ForecastMonitor(
        spark,
        scratch_path(spark, "monitor"),
        read_table(spark, data_dir, "forecast_log"),
    )
    return replay_as_stream(read_transactions(spark, data_dir), table)


def daily_demand_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily demand from incremental loads, each of which may correct earlier days."""
    return replay_in_loads(
        read_transactions(spark, data_dir),
        DailyDemand(spark, scratch_path(spark, "daily")),
    )

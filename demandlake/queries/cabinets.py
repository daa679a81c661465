"""Queries that select cabinets and products by revenue and sales history."""

from pyspark.sql import DataFrame, SparkSession

from demandlake.operators import cabinets
from demandlake.operators.cabinets import DIRECTORY_KEYS, summarize_sales
from demandlake.schemas import SERIES_KEYS
from demandlake.sources.tables import read_transactions


def top_cabinets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20% of cabinets by revenue."""
    return cabinets.top_cabinets(
        summarize_sales(read_transactions(spark, data_dir), ["device_name"])
    )


def product_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cabinet's products whose sales history spans at least 180 days."""
    return cabinets.long_lived_products(
        summarize_sales(read_transactions(spark, data_dir), SERIES_KEYS)
    )


def forecastable_cabinets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-revenue cabinets with at least three long-lived products."""
    return cabinets.select_forecastable_cabinets(
        summarize_sales(read_transactions(spark, data_dir), SERIES_KEYS)
    )


def cabinets_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cabinets whose revenue since 2022-01-01 is at or above the mean of cabinets with sales in that period."""
    recent_transactions = read_transactions(spark, data_dir).where(
        "sold_at >= TIMESTAMP_NTZ '2022-01-01'"
    )
    return cabinets.select_cabinets_above_mean(
        summarize_sales(recent_transactions, ["device_name"])
    )


def series_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product name and operator for each cabinet and barcode."""
    return cabinets.build_series_directory(
        summarize_sales(read_transactions(spark, data_dir), DIRECTORY_KEYS)
    )

"""Queries for demand series, their features, and training splits and windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.operators import series, windows
from demandlake.operators.features import (
    build_future_features,
    build_hourly_features,
    build_series_features,
)
from demandlake.operators.history import build_screened_history
from demandlake.plans.inputs import read_external_features
from demandlake.schemas import SERIES_KEYS
from demandlake.sources.tables import read_transactions

STEP_COLUMNS = ("step_no", "n_steps")


def _load_gap_filled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    transactions = read_transactions(spark, data_dir)
    return series.fill_gaps(
        series.aggregate_daily_sales(transactions), series.get_history_end(transactions)
    )


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units per cabinet, product and hour, omitting hours without sales."""
    return series.aggregate_hourly_sales(read_transactions(spark, data_dir))


def hourly_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar and cyclical features to hourly demand, for intraday analysis."""
    return build_hourly_features(hourly_demand(spark, data_dir))


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units per cabinet, product and day, gap-filled through the last complete week."""
    return series.build_daily_demand(read_transactions(spark, data_dir)).drop(
        *STEP_COLUMNS
    )


def sparsity_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each long-lived series varies enough to be forecast."""
    transactions = read_transactions(spark, data_dir)
    return series.apply_sparsity_screen(
        series.aggregate_daily_sales_with_times(transactions),
        series.get_history_end(transactions),
    )


def weekly_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled weekly series with calendar features."""
    transactions = read_transactions(spark, data_dir)
    history_end = series.get_history_end(transactions)
    return build_series_features(
        series.aggregate_daily_sales(transactions), history_end, grain="W"
    ).drop(*STEP_COLUMNS)


def daily_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled daily series with calendar, cyclical, weather and holiday features."""
    transactions = read_transactions(spark, data_dir)
    history_end = series.get_history_end(transactions)
    external_features = read_external_features(transactions, data_dir)
    return build_series_features(
        series.aggregate_daily_sales(transactions), history_end, external_features
    ).drop(*STEP_COLUMNS)


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily series features for the week after the history ends, for inference."""
    transactions = read_transactions(spark, data_dir)
    history_end = series.get_history_end(transactions)
    external_features = read_external_features(transactions, data_dir)
    return build_future_features(
        series.aggregate_daily_sales(transactions), history_end, external_features
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each daily series chronologically into train (first 85%) and test sets."""
    day_no = F.col("step_no").alias("day_no")
    split_name = series.split_name().alias("split_name")
    return _load_gap_filled_sales(spark, data_dir).select(
        *SERIES_KEYS, "sale_day", day_no, "units", split_name
    )


def univariate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scaled 7-day sliding windows of demand for every series, labelled with the next day's demand."""
    return windows.univariate_windows(_load_gap_filled_sales(spark, data_dir))


def multivariate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scaled 14-day sliding windows of features and demand for series that pass the sparsity screen."""
    transactions = read_transactions(spark, data_dir)
    history = build_screened_history(
        transactions, read_external_features(transactions, data_dir)
    )
    return windows.multivariate_windows(history.periods, history.features)


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three expanding-window validation folds for every daily series."""
    transactions = read_transactions(spark, data_dir)
    return series.build_expanding_folds(
        series.aggregate_daily_sales(transactions), series.get_history_end(transactions)
    )

"""Forecast accuracy queries that compare logged forecasts with actual sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.calendar import year_and_week
from demandlake.operators import scoring
from demandlake.sources.tables import read_table, read_transactions


def _load_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.join_forecasts_with_actuals(
        read_table(spark, data_dir, "forecast_log"), read_transactions(spark, data_dir)
    )


def forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged forecasts with daily actuals, for products the cabinet has stocked."""
    scored = scoring.filter_stocked_products(
        _load_scored_forecasts(spark, data_dir), read_transactions(spark, data_dir)
    )
    return scored.withColumns(year_and_week("sale_day")).select(
        *scoring.MODEL_SERIES_KEYS,
        "sale_day",
        "cal_year",
        "iso_week",
        "actuals",
        "predictions"
    )


def forecast_daily_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics and the share of days within tolerance, per model and series."""
    return scoring.compute_daily_errors(_load_scored_forecasts(spark, data_dir))


def forecast_weekly_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics on weekly totals and a confidence label, per model and series."""
    return scoring.compute_weekly_errors(_load_scored_forecasts(spark, data_dir))


def cabinet_error_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of weekly errors across products, per model and cabinet."""
    return scoring.compute_cabinet_errors(forecast_weekly_errors(spark, data_dir))


def model_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each model's weekly errors across all cabinets."""
    return scoring.compute_model_errors(forecast_weekly_errors(spark, data_dir))


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the lowest weekly MAPE for each series."""
    return scoring.select_best_models(forecast_weekly_errors(spark, data_dir))


def cabinet_weekly_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surplus and shortfall per cabinet and week if stocking had followed the best models' forecasts."""
    return scoring.compute_weekly_surplus(_load_scored_forecasts(spark, data_dir))


def sampled_product_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly actuals and forecasts for a sample of five products, for spot checks."""
    sampled_barcodes = scoring.sample_products(
        scoring.get_latest_forecasts(read_table(spark, data_dir, "forecast_log"))
    )
    return scoring.aggregate_by_product_week(
        _load_scored_forecasts(spark, data_dir).where(
            F.col("barcode").isin(sampled_barcodes)
        )
    )

"""Evaluate demand forecasts against actual sales.

A *scored* table has one row per ``model_name``, series and ``sale_day``, with ``actuals`` and
``predictions``. It may come from the forecast log or from a backtest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.functions.calendar import date_literal, week_end, year_and_week
from demandlake.functions.errors import (
    ERROR_METRICS,
    round_metric,
    confidence_label,
    error_metrics,
    tolerance_rate,
)
from demandlake.functions.nulls import all_not_null
from demandlake.operators.series import aggregate_daily_sales
from demandlake.schemas import SERIES_KEYS
from demandlake.scratch import materialize

MODEL_SERIES_KEYS = ["model_name", *SERIES_KEYS]


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest non-null forecast for each model, series and day, clipping negative values to 0."""
    latest = F.max_by("predicted_units", F.struct("issued_at", "forecast_id"))
    return (
        forecast_log.where(all_not_null(*SERIES_KEYS, "predicted_units"))
        .groupBy(*MODEL_SERIES_KEYS, F.col("target_date").alias("sale_day"))
        .agg(F.greatest(F.lit(0.0), latest).alias("predictions"))
    )


def join_forecasts_with_actuals(
    forecast_log: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Join the latest forecasts to daily units sold, using 0 for days without sales.

    Only transactions within the forecast log's date range are read.
    """
    start, end = map(
        date_literal,
        forecast_log.agg(F.min("target_date"), F.max("target_date")).first(),
    )
    in_date_range = F.col("sold_at").between(
        start.cast("timestamp_ntz"), F.date_add(end, 1).cast("timestamp_ntz")
    )
    actuals = aggregate_daily_sales(
        transactions.where(in_date_range)
    ).withColumnRenamed("units", "actuals")
    return (
        get_latest_forecasts(forecast_log)
        .join(actuals, [*SERIES_KEYS, "sale_day"], "left")
        .fillna(0, ["actuals"])
    )


def filter_stocked_products(forecasts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Keep forecasts for products with at least one order line in their cabinet."""
    return forecasts.join(transactions.select(*SERIES_KEYS).distinct(), SERIES_KEYS)


def _sum_actuals_and_predictions() -> list:
    return [
        F.sum("actuals").alias("actuals"),
        F.sum("predictions").alias("predictions"),
    ]


def compute_daily_errors(scored: DataFrame) -> DataFrame:
    """Compute error metrics per model and series from daily values."""
    return scored.groupBy(*MODEL_SERIES_KEYS).agg(
        F.count("*").alias("n_days"),
        *error_metrics(),
        tolerance_rate().alias("tolerance_rate"),
    )


def compute_weekly_errors(scored: DataFrame) -> DataFrame:
    """Compute error metrics and a confidence label per model and series from weekly totals.

    Cabinets are restocked weekly, so forecasting a sale one day early is not an error. Weeks are grouped by
    calendar year and ISO week number.
    """
    return (
        scored.repartition(*SERIES_KEYS)
        .withColumns(year_and_week("sale_day"))
        .groupBy(*MODEL_SERIES_KEYS, "cal_year", "iso_week")
        .agg(*_sum_actuals_and_predictions())
        .groupBy(*MODEL_SERIES_KEYS)
        .agg(F.count("*").alias("n_weeks"), *error_metrics())
        .withColumn("confidence_label", confidence_label("mape"))
    )


def compute_cabinet_errors(series_errors: DataFrame) -> DataFrame:
    """Compute each metric's mean and population standard deviation over a cabinet's products, per model."""
    aggregations = []
    for metric in ERROR_METRICS:
        aggregations += [
            F.avg(metric).alias(f"mean_{metric}"),
            F.round(F.stddev_pop(metric), 9).alias(f"std_{metric}"),
        ]
    return series_errors.groupBy("model_name", "device_name").agg(
        F.count("*").alias("n_series"), *aggregations
    )


def compute_model_errors(series_errors: DataFrame) -> DataFrame:
    """Average error metrics per model, weighting cabinets equally regardless of product count."""
    means = [
        F.avg(f"mean_{metric}").alias(f"mean_agg_{metric}")
        for metric in ("mse", "mae", "rmse", "mape")
    ]
    return (
        compute_cabinet_errors(series_errors)
        .groupBy("model_name")
        .agg(F.count("*").alias("n_cabinets"), *means)
    )


def select_best_models(series_errors: DataFrame) -> DataFrame:
    """Select the model with the lowest ``mape`` per series, breaking ties by ascending model name."""
    best = F.min(F.struct(round_metric("mape"), "model_name", "mape"))
    return (
        series_errors.groupBy(*SERIES_KEYS)
        .agg(best.alias("best"), F.count("*").alias("n_models"))
        .select(*SERIES_KEYS, "best.model_name", "best.mape", "n_models")
    )


def compute_weekly_surplus(scored: DataFrame) -> DataFrame:
    """Compute surplus and shortfall units per cabinet and week when stocking by each product's best model."""
    scored = materialize(scored)
    best_models = select_best_models(compute_weekly_errors(scored)).select(
        *MODEL_SERIES_KEYS
    )
    return (
        scored.join(best_models, MODEL_SERIES_KEYS)
        .groupBy(*MODEL_SERIES_KEYS, week_end("sale_day").alias("week_end"))
        .agg(*_sum_actuals_and_predictions())
        .groupBy("device_name", "week_end")
        .agg(
            F.count("*").alias("n_products"),
            F.sum("predictions").alias("predicted_units"),
            F.sum("actuals").alias("actual_units"),
            F.expr("round(sum(greatest(predictions - actuals, 0)), 6)").alias(
                "surplus_units"
            ),
            F.expr("round(sum(greatest(actuals - predictions, 0)), 6)").alias(
                "shortfall_units"
            ),
        )
    )


def sample_products(df: DataFrame, n_products: int = 5, seed: int = 0) -> list[str]:
    """Sample barcodes uniformly. The result is deterministic for a given seed, regardless of row order."""
    sample_key = F.md5(F.concat(F.lit(f"{seed}:"), "barcode"))
    sample = (
        df.select("barcode").distinct().orderBy(sample_key, "barcode").limit(n_products)
    )
    return [row.barcode for row in sample.collect()]


def aggregate_by_product_week(scored: DataFrame) -> DataFrame:
    """Sum actuals and predictions per barcode, model and week across all cabinets."""
    return scored.groupBy(
        "barcode", "model_name", week_end("sale_day").alias("week_end")
    ).agg(*_sum_actuals_and_predictions())

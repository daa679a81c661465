"""Demand forecasting queries: training and inference jobs, individual models, and experiments."""

from pyspark.sql import DataFrame, SparkSession

from demandlake.models import arima, backtest, tuning
from demandlake.models.demand import BoostedTrees, RandomForest, SlidingWindow
from demandlake.operators.history import History, build_screened_history
from demandlake.plans import experiments, horizons, retraining
from demandlake.plans.forecast import ForecastJob, ForecastSettings
from demandlake.plans.inputs import read_external_features
from demandlake.scratch import output_path
from demandlake.sources.tables import read_table, read_transactions


def _load_history(spark: SparkSession, data_dir: str) -> History:
    transactions = read_transactions(spark, data_dir)
    return build_screened_history(
        transactions, read_external_features(transactions, data_dir)
    )


def forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout forecasts from three models for the top cabinets, with weekly errors and confidence labels."""
    return ForecastJob(spark, data_dir, output_path(spark, "forecast")).run("train")


def forecast_next_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each backtested series and next week's forecast from its best model."""
    job = ForecastJob(spark, data_dir, output_path(spark, "forecast"))
    job.run("train")
    return job.run("infer")


def forecast_retraining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered exports, retrain, and return the corrected weekly history and next week's forecast."""
    delivery_name = retraining.derive_delivery_name(
        read_table(spark, data_dir, "transaction_exports")
    )
    return retraining.run(
        spark, data_dir, output_path(spark, "retraining"), delivery_name
    )


def forecast_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily holdout demand for every forecastable series with a random forest."""
    return backtest.hold_out(_load_history(spark, data_dir), RandomForest())


def forecast_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily holdout demand for every forecastable series with gradient-boosted trees."""
    return backtest.hold_out(_load_history(spark, data_dir), BoostedTrees())


def forecast_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily holdout demand for every forecastable series from a 14-day lookback window."""
    return backtest.hold_out(_load_history(spark, data_dir), SlidingWindow())


def forecast_horizon_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts one to seven days ahead of every holdout day, with errors per horizon."""
    return horizons.backtest_horizons(spark, data_dir, output_path(spark, "horizons"))[
        "horizon_forecasts"
    ]


def forecast_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prediction intervals for the holdout period (with actuals) and for next week."""
    outputs = horizons.forecast_intervals(
        spark, data_dir, output_path(spark, "intervals")
    )
    return outputs["tested_intervals"].unionByName(
        outputs["next_intervals"], allowMissingColumns=True
    )


def forecast_seasonal_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily holdout demand with one seasonal ARIMA model per forecastable series."""
    return arima.hold_out(build_screened_history(read_transactions(spark, data_dir)))


def forecast_weekly_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly holdout totals for every forecastable series with a random forest."""
    return backtest.hold_out(
        build_screened_history(read_transactions(spark, data_dir), grain="W"),
        RandomForest(),
    )


def forecast_expanding_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest forecasts and their MSE from three-fold expanding-window cross-validation per series."""
    return backtest.expanding_cv(
        build_screened_history(read_transactions(spark, data_dir)), RandomForest()
    )


def forest_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation errors for ten random samples from the random forest's hyperparameter grid."""
    return tuning.tune_hyperparameters(_load_history(spark, data_dir)).scores


def weather_holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout forecasts with and without weather and holiday features to measure the effect of each."""
    return backtest.compare_feature_sets(_load_history(spark, data_dir))


def window_length_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout forecasts from the sliding-window model with lookbacks of 7, 14, 21 and 28 days."""
    return backtest.compare_window_lengths(_load_history(spark, data_dir))


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily holdout errors of the three models and a weekly seasonal naive baseline on all forecastable series."""
    return backtest.compare_models(_load_history(spark, data_dir))


def forecast_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one random forest experiment and return its logged parameters and mean errors."""
    settings = ForecastSettings(models=["RF"])
    return experiments.run(
        spark, data_dir, output_path(spark, "experiments"), settings
    ).drop("run_id")

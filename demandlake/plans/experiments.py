"""Forecasting experiment tracking: a run table, plus the saved models and predictions for each run."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.models.backtest import expanding_cv, stack
from demandlake.operators.scoring import MODEL_SERIES_KEYS
from demandlake.plans.forecast import ForecastJob, ForecastSettings
from demandlake.session import run_in_parallel
from demandlake.sources.sinks import new_run_id
from demandlake.sources.tables import TableSource

RUN_TABLE_SCHEMA = (
    "run_id string, model_name string, n_pct_cabinets double, n_days_limit int, windows_size int, "
    "resample_method string, n_series bigint, model_params string, "
    "mean_mse_error_aggregated double, mean_cv_error double"
)


def read_runs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the run table, which has one row per run and model. Run IDs sort chronologically."""
    return spark.read.schema(RUN_TABLE_SCHEMA).parquet(f"{output_dir}/run_table")


def _average_metric_by_model(
    df: DataFrame, metric: str
) -> dict[str, tuple[int, float]]:
    per_series = df.groupBy(*MODEL_SERIES_KEYS).agg(F.max(metric).alias(metric))
    per_model = per_series.groupBy("model_name").agg(F.count("*"), F.avg(metric))
    return {name: (n_series, mean) for name, n_series, mean in per_model.collect()}


def run(
    spark: SparkSession,
    data: TableSource,
    output_dir: str,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Backtest and cross-validate the models, append one row per model to the run table, and return those rows.

    The fitted models and both sets of predictions are saved under ``runs/<run_id>``. The rows are appended last, so
    the table contains only completed runs.
    """
    run_id = new_run_id()
    run_dir = f"{output_dir}/runs/{run_id}"
    job = ForecastJob(spark, data, run_dir, settings)
    history = job.history

    def evaluate_holdout() -> dict:
        backtest_result = job.train()
        for name, fitted in backtest_result.models.items():
            fitted.save(f"{run_dir}/models/{name}")
        return _average_metric_by_model(backtest_result.forecasts, "mean_squared_error")

    def cross_validate() -> dict:
        folds = {
            name: expanding_cv(history, job.forecasters[name])
            for name in settings.models
        }
        stack(folds, "model_name").write.parquet(f"{run_dir}/cross_validation")
        return _average_metric_by_model(
            spark.read.parquet(f"{run_dir}/cross_validation"), "cv_score"
        )

    weekly_mse, cv_error = run_in_parallel(spark, [evaluate_holdout, cross_validate])

    def build_run_row(name: str) -> tuple:
        run_params = (
            float(settings.cabinet_share),
            settings.min_days,
            settings.window_days,
            settings.grain,
        )
        n_series, mse = weekly_mse.get(name, (0, None))
        _, cv_score = cv_error.get(name, (0, None))
        return (
            run_id,
            name,
            *run_params,
            n_series,
            json.dumps(asdict(job.forecasters[name])),
            mse,
            cv_score,
        )

    run_rows = spark.createDataFrame(
        [build_run_row(name) for name in dict.fromkeys(settings.models)],
        RUN_TABLE_SCHEMA,
    )
    run_rows.hint("rebalance").write.mode("append").parquet(f"{output_dir}/run_table")
    return read_runs(spark, output_dir).where(F.col("run_id") == run_id)

"""Forecasting job: backtest several models, then forecast future days with the best model for each series."""

import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.calendar import year_and_week
from demandlake.models import backtest
from demandlake.models.demand import (
    FORECASTERS,
    BoostedTrees,
    DirectWindow,
    FittedForecaster,
    Forecaster,
    RandomForest,
)
from demandlake.models.profiles import TrainingSet
from demandlake.operators import scoring, series
from demandlake.operators.cabinets import (
    DIRECTORY_KEYS,
    TOP_CABINET_SHARE,
    select_forecastable_cabinets,
    summarize_sales,
    build_series_directory,
)
from demandlake.operators.guards import require_unique
from demandlake.operators.history import History, build_screened_history
from demandlake.operators.joins import join_lookup
from demandlake.operators.prepare import START_DATE
from demandlake.plans.inputs import load_prepared_transactions, read_external_features
from demandlake.schemas import SERIES_KEYS, to_ddl
from demandlake.scratch import materialize
from demandlake.session import run_in_parallel
from demandlake.sources.sinks import publish_csv, read_published
from demandlake.sources.tables import TableSource

MODES = ("train", "infer")

_DIMENSION_COLUMNS = {
    "sale_day": "date",
    "cal_year": "int",
    "iso_week": "int",
    "device_name": "string",
    "organization_id": "string",
    "barcode": "string",
    "product_name": "string",
}
BACKTEST_COLUMNS = {
    **_DIMENSION_COLUMNS,
    "actuals": "bigint",
    "predictions": "double",
    "model_name": "string",
    "mean_squared_error": "double",
    "root_mean_squared_error": "double",
    "mape": "double",
    "confidence_label": "string",
}


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for the forecasting job.

    History runs from ``start_date`` to the last Sunday on or before ``as_of``, which defaults to the latest sale date.
    A series is forecast if it is in the top ``cabinet_share`` of cabinets, has sales spanning ``min_days``, and
    no single daily value accounts for more than ``sparsity_level`` of its days.
    """

    models: Sequence[str] = tuple(FORECASTERS)
    grain: str = "D"
    start_date: date = START_DATE
    as_of: date | None = None
    organizations: Sequence[str] | None = None
    cabinet_share: float = TOP_CABINET_SHARE
    min_days: int = series.MIN_ACTIVE_DAYS
    train_share: float = series.TRAIN_SHARE
    sparsity_level: float = series.SPARSITY_LEVEL
    use_weather: bool = True
    use_holidays: bool = True
    horizon_days: int = 7
    forest_trees: int = RandomForest.n_trees
    forest_depth: int = RandomForest.max_depth
    boosted_trees: int = BoostedTrees.n_trees
    boosted_depth: int = BoostedTrees.max_depth
    learning_rate: float = BoostedTrees.learning_rate
    window_days: int = DirectWindow.window_days
    validation_share: float = DirectWindow.validation_share
    patience: int = DirectWindow.patience
    seed: int = 0

    def __post_init__(self):
        if not self.models or not set(self.models) <= set(FORECASTERS):
            raise ValueError(
                f"unknown model in {list(self.models)}; choose from {', '.join(FORECASTERS)}"
            )
        if series.parse_grain(self.grain) != series.DAILY and "WINDOW" in self.models:
            raise ValueError("the WINDOW model needs the daily grain")

    def forecasters(self) -> dict[str, Forecaster]:
        early_stopping = {
            "validation_share": self.validation_share,
            "patience": self.patience,
        }
        return {
            "RF": RandomForest(self.seed, self.forest_trees, self.forest_depth),
            "GBT": BoostedTrees(
                self.seed,
                self.boosted_trees,
                self.boosted_depth,
                self.learning_rate,
                **early_stopping,
            ),
            "WINDOW": DirectWindow(
                self.seed, self.window_days, max(7, self.horizon_days), **early_stopping
            ),
        }


@dataclass(frozen=True)
class Backtest:
    forecasts: DataFrame
    summary: DataFrame
    models: dict[str, FittedForecaster]


class ForecastJob:
    """Forecast the series that pass screening in the top cabinets by revenue.

    The window model is backtested the same way it runs at inference: each week is forecast from the preceding Sunday.
    This prevents leakage, as no model sees sales from the week it is evaluated on.

    In weekly results ``sale_day`` is the Sunday that ends the week. ``forecasters`` maps model names to their
    hyperparameters, which can be replaced with tuned ones before a run.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: TableSource,
        output_dir: str,
        settings=ForecastSettings(),
    ):
        self.spark = spark
        self.data = data
        self.output_dir = output_dir
        self.settings = settings
        self.forecasters = settings.forecasters()

    @cached_property
    def _selection(self) -> tuple[History, DataFrame]:
        settings = self.settings
        transactions = load_prepared_transactions(
            self.spark, self.data, settings.start_date, settings.organizations
        )
        summary = materialize(
            summarize_sales(transactions, [*DIRECTORY_KEYS, "new_location"])
        )
        cabinets = materialize(
            select_forecastable_cabinets(
                summary, settings.cabinet_share, settings.min_days
            )
        )
        selected_summary = join_lookup(summary, cabinets, ["device_name"], "semi")

        def build_history() -> History:
            external_features = read_external_features(
                selected_summary, self.data, settings.use_weather, settings.use_holidays
            )
            criteria = series.ScreeningCriteria(
                settings.min_days, settings.train_share, settings.sparsity_level
            )
            as_of = (
                settings.as_of
                or summary.agg(F.to_date(F.max("last_sold_at"))).first()[0]
            )
            history = build_screened_history(
                transactions,
                external_features,
                settings.grain,
                criteria,
                cabinets,
                as_of,
            )
            require_unique(history.periods, [*SERIES_KEYS, history.grain.period])
            return history

        return tuple(
            run_in_parallel(
                self.spark,
                [
                    build_history,
                    lambda: materialize(build_series_directory(selected_summary)),
                ],
            )
        )

    @property
    def history(self) -> History:
        return self._selection[0]

    def _described(self, df: DataFrame) -> DataFrame:
        return df.withColumns(year_and_week("sale_day")).join(
            self._selection[1], SERIES_KEYS, "left"
        )

    def _by_day(self, df: DataFrame) -> DataFrame:
        return df.withColumnRenamed(self.history.grain.period, "sale_day")

    def train(self) -> Backtest:
        """Fit every model on the training periods; publish ``backtest`` and ``model_summary``."""
        history = self.history
        model_names = list(dict.fromkeys(self.settings.models))
        training_set = TrainingSet(history.train)

        def backtest_model(name: str) -> tuple[FittedForecaster, DataFrame, float]:
            start_time = time.monotonic()
            fitted = self.forecasters[name].fit(training_set, history.features)
            holdout_forecasts = materialize(
                self._by_day(backtest.held_out_forecasts(fitted, history))
            )
            return fitted, holdout_forecasts, time.monotonic() - start_time

        models, holdout_forecasts, durations = zip(
            *run_in_parallel(
                self.spark, [partial(backtest_model, name) for name in model_names]
            )
        )
        predictions = backtest.stack(
            dict(zip(model_names, holdout_forecasts)), "model_name"
        )
        errors = materialize(scoring.compute_weekly_errors(predictions))
        forecasts = (
            self._described(predictions.join(errors, scoring.MODEL_SERIES_KEYS))
            .withColumnsRenamed(
                {"mse": "mean_squared_error", "rmse": "root_mean_squared_error"}
            )
            .select(*BACKTEST_COLUMNS)
        )
        elapsed = F.map_from_arrays(F.lit(model_names), F.lit(list(durations)))[
            F.col("model_name")
        ]
        summary = scoring.compute_model_errors(errors).withColumn(
            "elapsed_seconds", elapsed
        )
        outputs = {"backtest": forecasts, "model_summary": summary}
        run_in_parallel(
            self.spark,
            [
                partial(publish_csv, df, self.output_dir, name)
                for name, df in outputs.items()
            ],
        )
        return Backtest(forecasts, summary, dict(zip(model_names, models)))

    def infer(self) -> DataFrame:
        """Refit the saved backtest's best models on all history; publish the history and predictions as ``forecast``.

        Series that became eligible after the backtest fall back to the most frequently selected model.
        """
        saved_backtest = read_published(
            self.spark, self.output_dir, "backtest", to_ddl(BACKTEST_COLUMNS)
        )
        best_models = materialize(
            scoring.select_best_models(saved_backtest).select(
                *scoring.MODEL_SERIES_KEYS
            )
        )
        model_counts = (
            best_models.groupBy("model_name")
            .count()
            .orderBy(F.desc("count"), "model_name")
        )
        model_names = [row.model_name for row in model_counts.collect()] or list(
            self.settings.models[:1]
        )

        def assign_model(periods: DataFrame) -> DataFrame:
            return periods.join(best_models, SERIES_KEYS, "left").fillna(
                model_names[0], ["model_name"]
            )

        history = self.history
        is_future = F.col("units").isNull()
        variants = {
            name: (self.forecasters[name].on_all_periods(), history.features)
            for name in model_names
        }
        models, future_periods = run_in_parallel(
            self.spark,
            [
                lambda: backtest.fit_all(history.periods, variants),
                lambda: materialize(history.future(self.settings.horizon_days)),
            ],
        )
        timeline = assign_model(
            history.periods.unionByName(future_periods, allowMissingColumns=True)
        )
        model_predictions = [
            models[name].predict(timeline.where(F.col("model_name") == name), is_future)
            for name in model_names
        ]
        predictions = materialize(reduce(DataFrame.union, model_predictions))
        combined = assign_model(history.periods).unionByName(
            predictions, allowMissingColumns=True
        )
        forecast = self._described(self._by_day(combined)).select(
            *_DIMENSION_COLUMNS,
            F.coalesce("predictions", "units").alias("actuals"),
            F.when(is_future, "TRUE").otherwise("FALSE").alias("is_predicted"),
            "model_name",
        )
        publish_csv(forecast, self.output_dir, "forecast")
        return forecast

    def run(self, mode: str) -> DataFrame:
        """Run the job. 'train' returns hold-out forecasts; 'infer' requires a prior training run in ``output_dir``."""
        if mode not in MODES:
            raise ValueError(f"unknown mode {mode!r}; choose from {', '.join(MODES)}")
        return self.train().forecasts if mode == "train" else self.infer()

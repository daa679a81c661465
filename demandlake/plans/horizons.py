"""Multi-horizon forecasting: a backtest by horizon, and prediction intervals for the coming week."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.errors import error_metrics
from demandlake.models import backtest
from demandlake.models.demand import DirectWindow
from demandlake.models.intervals import calibrate
from demandlake.models.profiles import TrainingSet, is_validation
from demandlake.operators import series
from demandlake.operators.history import History, build_screened_history
from demandlake.plans.inputs import read_external_features
from demandlake.schemas import SERIES_KEYS
from demandlake.scratch import materialize, short_lived_scratch
from demandlake.session import run_in_parallel
from demandlake.sources.sinks import publish_all
from demandlake.sources.tables import TableSource, read_transactions


@dataclass(frozen=True)
class HorizonSettings:
    """Settings for multi-horizon forecasting.

    The latest ``validation_share`` of each series' training days is used for early stopping.
    """

    window_days: int = DirectWindow.window_days
    days_ahead: int = DirectWindow.days_ahead
    patience: int = DirectWindow.patience
    validation_share: float = DirectWindow.validation_share
    train_share: float = series.TRAIN_SHARE
    as_of: date | None = None
    use_weather: bool = True
    use_holidays: bool = True

    def __post_init__(self):
        self.forecaster()

    def forecaster(self) -> DirectWindow:
        return DirectWindow(
            window_days=self.window_days,
            days_ahead=self.days_ahead,
            patience=self.patience,
            validation_share=self.validation_share,
        )

    def history(self, spark: SparkSession, data: TableSource) -> History:
        transactions = read_transactions(spark, data)
        external_features = read_external_features(
            transactions, data, self.use_weather, self.use_holidays
        )
        criteria = series.ScreeningCriteria(train_share=self.train_share)
        return build_screened_history(
            transactions, external_features, screen=criteria, as_of=self.as_of
        )


@dataclass(frozen=True)
class IntervalSettings(HorizonSettings):
    lower_quantile: float = 0.1
    upper_quantile: float = 0.9

    def __post_init__(self):
        super().__post_init__()
        if not 0 < self.lower_quantile <= self.upper_quantile < 1:
            raise ValueError(
                "the quantiles must lie between 0 and 1, the lower one first"
            )


def backtest_horizons(
    spark: SparkSession,
    data: TableSource,
    output_dir: str,
    settings: HorizonSettings = HorizonSettings(),
) -> dict[str, DataFrame]:
    """Run a rolling-origin backtest on the hold-out days, using no sales after each origin, and score each horizon.

    Publishes and returns ``horizon_forecasts``, ``horizon_errors`` and ``training_rounds``.
    """
    with short_lived_scratch(spark):
        history = settings.history(spark, data)
        fitted = settings.forecaster().fit(TrainingSet(history.train), history.features)
        forecasts = materialize(backtest.rolling_origins(fitted, history))
        errors = forecasts.groupBy("horizon").agg(
            F.count("*").alias("n_forecasts"), *error_metrics()
        )
        horizon_metrics = F.broadcast(errors.select("horizon", "mae", "rmse"))
        rounds = fitted.model.rounds() if fitted.model else []
        return publish_all(
            output_dir,
            horizon_forecasts=forecasts.join(horizon_metrics, "horizon").select(
                *forecasts.columns, "mae", "rmse"
            ),
            horizon_errors=errors,
            training_rounds=spark.createDataFrame(
                rounds, "round_no int, validation_error double, is_kept boolean"
            ),
        )


def forecast_intervals(
    spark: SparkSession,
    data: TableSource,
    output_dir: str,
    settings: IntervalSettings = IntervalSettings(),
) -> dict[str, DataFrame]:
    """Compute demand prediction intervals for each series and future day, and evaluate coverage on hold-out days.

    Publishes and returns ``next_intervals``, ``tested_intervals`` and ``interval_coverage`` (the shares of hold-out
    days below, inside and above their interval). Hold-out days are all forecast at the longest horizon by a model
    fitted on training days only. Future days are forecast by a model fitted on the full history.
    """
    forecaster = settings.forecaster()
    max_horizon = F.lit(settings.days_ahead)
    with short_lived_scratch(spark):
        history = settings.history(spark, data)

        def predict_out_of_sample() -> DataFrame:
            fitted = forecaster.fit(TrainingSet(history.train), history.features)
            is_out_of_sample = is_validation(settings.validation_share)
            return materialize(
                backtest.at_horizons(
                    fitted, history.periods, is_out_of_sample, F.array(max_horizon)
                )
            )

        def predict_future() -> DataFrame:
            fitted = forecaster.on_all_periods().fit(
                TrainingSet(history.periods), history.features
            )
            timeline = history.periods.unionByName(
                history.future(settings.days_ahead), allowMissingColumns=True
            )
            return materialize(fitted.predict(timeline, F.col("units").isNull()))

        backtest_forecasts, future_forecasts = run_in_parallel(
            spark, [predict_out_of_sample, predict_future]
        )
        bounds = calibrate(
            backtest_forecasts.where(history.is_train),
            settings.lower_quantile,
            settings.upper_quantile,
        ).bounds()
        holdout_intervals = backtest_forecasts.where(~history.is_train).select(
            *SERIES_KEYS, "sale_day", F.col("units").alias("actuals"), *bounds
        )
        return publish_all(
            output_dir,
            next_intervals=future_forecasts.select(*SERIES_KEYS, "sale_day", *bounds),
            tested_intervals=holdout_intervals,
            interval_coverage=holdout_intervals.selectExpr(
                "count(*) AS n_days",
                "avg(int(actuals < lower_units)) AS share_below",
                "avg(int(actuals BETWEEN lower_units AND upper_units)) AS share_inside",
                "avg(int(actuals > upper_units)) AS share_above",
            ),
        )

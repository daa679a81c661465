"""Demand forecasters. Each is a global model trained across all series.

A model predicts demand relative to the series' weekday baseline, using period features and series-level features
(see ``profiles``). Pooling lets low-volume products benefit from seasonal, holiday and weather effects that are only
clear across the whole fleet, while series-level features let products respond differently (e.g. soup vs. ice cream).
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlake import files
from demandlake.models.horizon_regression import (
    compute_gram_matrices,
    train_with_early_stopping,
)
from demandlake.models.origins import WindowLayout
from demandlake.models.profiles import (
    AggregatedExamples,
    TrainingSet,
    is_validation,
    tree_inputs,
    join_profiles,
)
from demandlake.models.training import find_best_round
from demandlake.schemas import SERIES_KEYS

MLLIB_MAX_DEPTH = 30

# Caps the minimum leaf size of a boosted tree, as a fraction of the training periods.
BOOSTED_MIN_LEAF_SHARE = 0.03


@dataclass(frozen=True)
class Forecaster(ABC):
    """Base class for forecasters. Fields are the model's hyperparameters."""

    seed: int = 0

    @abstractmethod
    def inputs(
        self, enriched_df: DataFrame, features: Sequence[str], row_filter: Column
    ) -> DataFrame:
        """Build model inputs for the periods matching ``row_filter``. Profiles must already be joined."""

    @abstractmethod
    def learn(
        self, training_set: TrainingSet, features: Sequence[str]
    ) -> Transformer | None:
        """Fit a regression on relative demand, or return None if there is no usable training data."""

    def fit(
        self, training_set: TrainingSet, features: Sequence[str]
    ) -> "FittedForecaster":
        return FittedForecaster(
            self,
            list(features),
            training_set.profiles,
            self.learn(training_set, features),
        )

    def on_all_periods(self) -> "Forecaster":
        """Return a forecaster with the same hyperparameters for a final fit on all periods."""
        return self


@dataclass(frozen=True, kw_only=True)
class EarlyStoppingMixin(Forecaster):
    """Holds out the latest ``validation_share`` of each series' training periods for early stopping.

    Training stops after ``patience`` rounds without a lower validation error and keeps the best round. With ``refit``,
    the model is then retrained on all training periods for that number of rounds.
    """

    validation_share: float = 0.15
    patience: int = 5
    refit: bool = False

    def __post_init__(self):
        if not 0 < self.validation_share < 1 or self.patience < 1:
            raise ValueError(
                "the validation share must lie between 0 and 1, and the patience be at least 1"
            )

    def on_all_periods(self) -> Forecaster:
        return replace(self, refit=True)


@dataclass(frozen=True)
class TreeForecaster(Forecaster):
    """Predicts a period's demand from its calendar, weather and holiday features plus series-level features.

    Periods are weighted by baseline units. The minimum leaf weight is ``min_leaf_rows`` times the mean period weight.
    """

    n_trees: int = 100
    max_depth: int = 5
    min_leaf_rows: int = field(default=100, kw_only=True)

    @abstractmethod
    def estimator(self) -> RandomForestRegressor | GBTRegressor:
        """Build the MLlib ensemble estimator with the params that don't depend on the training data."""

    def inputs(
        self, enriched_df: DataFrame, features: Sequence[str], row_filter: Column
    ) -> DataFrame:
        return enriched_df.where(row_filter).withColumn(
            "features", array_to_vector(tree_inputs(features))
        )

    def leaf_share(self, n_periods: int) -> float:
        return self.min_leaf_rows / n_periods

    def grow(self, examples: AggregatedExamples, **params) -> Transformer | None:
        if not examples.n_periods:
            return None
        estimator = self.estimator().setParams(seed=self.seed, **params)
        min_leaf_fraction = max(
            self.leaf_share(examples.n_periods), estimator.getMinWeightFractionPerNode()
        )
        # MLlib rejects a fraction of 0.5 or more, which leaves no room for a split, so request depth 0 instead.
        split_params = (
            {"minWeightFractionPerNode": min_leaf_fraction}
            if min_leaf_fraction < 0.5
            else {"maxDepth": 0}
        )
        return estimator.setParams(**split_params).fit(examples.rows)


@dataclass(frozen=True)
class RandomForest(TreeForecaster):
    """Random forest forecaster. ``min_split_share`` is the minimum fraction of training rows needed to split a node.

    When it is set, all rows have equal weight. MLlib constrains child nodes rather than parents, so each child must
    hold half that fraction, or ``min_leaf_rows`` if larger. This prevents splitting smaller nodes, but also rules out
    very unbalanced splits of large ones. The fraction also bounds tree depth; a ``max_depth`` above MLlib's limit is
    accepted only if no tree could exceed that limit.
    """

    max_features: int = 8
    min_split_share: float = 0.0
    bootstrap: bool = True

    def __post_init__(self):
        if (
            self.max_depth > MLLIB_MAX_DEPTH
            and (MLLIB_MAX_DEPTH + 2) * self.min_split_share / 2 <= 1
        ):
            raise ValueError(f"MLlib can't grow trees deeper than {MLLIB_MAX_DEPTH}")

    def estimator(self) -> RandomForestRegressor:
        return RandomForestRegressor(
            numTrees=self.n_trees,
            maxDepth=min(self.max_depth, MLLIB_MAX_DEPTH),
            featureSubsetStrategy=str(self.max_features),
            minWeightFractionPerNode=self.min_split_share / 2,
            bootstrap=self.bootstrap,
            weightCol="n_periods" if self.min_split_share else "weight",
            # Thousands of shallow trees train faster in batches of a few hundred, which fit in the CPU cache.
            maxMemoryInMB=1 if self.min_split_share else 256,
        )

    def learn(
        self, training_set: TrainingSet, features: Sequence[str]
    ) -> Transformer | None:
        return self.grow(
            training_set.pooled(features, leaf_share=self.min_split_share / 2)
        )


@dataclass(frozen=True)
class BoostedTrees(TreeForecaster, EarlyStoppingMixin):
    """Gradient-boosted tree forecaster that adds one tree per round, up to ``n_trees``.

    MLlib's built-in early stopping ends at the first tree with no improvement, which often underfits. Instead, the
    model is retrained with increasingly many trees until ``patience`` is exhausted or ``n_trees`` is reached.
    """

    max_depth: int = 3
    learning_rate: float = 0.1

    def leaf_share(self, n_periods: int) -> float:
        """Cap the minimum leaf fraction so small fleets can still split on holidays; early stopping limits overfitting."""
        return min(super().leaf_share(n_periods), BOOSTED_MIN_LEAF_SHARE)

    def estimator(self) -> GBTRegressor:
        return GBTRegressor(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            weightCol="weight",
        )

    def learn(
        self, training_set: TrainingSet, features: Sequence[str]
    ) -> Transformer | None:
        examples = training_set.pooled(features, self.validation_share)
        if not (examples.n_periods and examples.n_held_back):
            return None
        train_examples = replace(
            examples, rows=examples.rows.where("NOT is_validation")
        )
        n_rounds = 3 * self.patience
        while True:
            model = self.grow(train_examples, maxIter=min(n_rounds, self.n_trees))
            errors = model.evaluateEachIteration(
                examples.rows.where("is_validation"), "squared"
            )
            best_round = find_best_round(errors, self.patience)
            if n_rounds >= min(best_round + self.patience, self.n_trees):
                break
            n_rounds *= 3
        if best_round == len(errors) and not self.refit:
            return model
        return self.grow(
            training_set.pooled(features) if self.refit else train_examples,
            maxIter=best_round,
        )


@dataclass(frozen=True)
class SlidingWindow(Forecaster):
    """Ridge regression that adjusts a day's baseline demand using the preceding ``window_days``.

    Forecasts one day ahead; use ``DirectWindow`` for longer horizons.
    """

    window_days: int = 14
    ridge: float = 1.0

    def inputs(
        self, enriched_df: DataFrame, features: Sequence[str], row_filter: Column
    ) -> DataFrame:
        lagged_df = WindowLayout(features, self.window_days).with_past(
            enriched_df, row_filter
        )
        return lagged_df.withColumn(
            "features", array_to_vector(F.concat("past", "own"))
        )

    def learn(
        self, training_set: TrainingSet, features: Sequence[str]
    ) -> Transformer | None:
        is_example = (F.col("step_no") > self.window_days) & (F.col("usual") > 0)
        if training_set.described.where(is_example).isEmpty():
            return None
        examples_df = self.inputs(training_set.described, features, is_example)
        regression = LinearRegression(
            weightCol="usual", regParam=self.ridge, solver="normal"
        )
        return regression.fit(
            examples_df.selectExpr("features", "units / usual AS label", "usual")
        )


@dataclass(frozen=True)
class DirectWindow(EarlyStoppingMixin):
    """Adjusts baseline demand for each of the next ``days_ahead`` using the ``window_days`` up to the forecast origin.

    Uses direct multi-step forecasting: each horizon has its own regression, so no intermediate day is imputed.
    """

    window_days: int = 14
    days_ahead: int = 7
    max_rounds: int = 500

    def __post_init__(self):
        super().__post_init__()
        if min(self.window_days, self.days_ahead, self.max_rounds) < 1:
            raise ValueError(
                "the window, the days ahead and the rounds must be at least 1"
            )

    def layout(self, features: Sequence[str]) -> WindowLayout:
        return WindowLayout(features, self.window_days, self.days_ahead)

    def inputs(
        self, enriched_df: DataFrame, features: Sequence[str], row_filter: Column
    ) -> DataFrame:
        """Build model inputs. The origin is the last observed day if units are null, otherwise the previous Sunday."""
        last_observed = F.last(
            F.when(F.isnotnull("units"), F.col("sale_day")), ignorenulls=True
        )
        days_since_observed = F.datediff(
            "sale_day",
            last_observed.over(Window.partitionBy(*SERIES_KEYS).orderBy("sale_day")),
        )
        horizon = F.when(F.isnull("units"), days_since_observed).otherwise(
            F.col("week_day") % self.days_ahead + 1
        )
        layout = self.layout(features)
        return layout.from_origin(
            layout.with_past(enriched_df, row_filter, horizon=horizon)
        )

    def learn(
        self, training_set: TrainingSet, features: Sequence[str]
    ) -> Transformer | None:
        layout = self.layout(features)
        is_example = (F.col("step_no") > self.window_days) & (F.col("usual") > 0)
        training_columns = {
            "label": F.when(is_example, F.expr("units / usual")),
            "weight": F.when(is_example, F.col("usual")),
            "is_validation": is_validation(self.validation_share),
        }
        gram_matrices = compute_gram_matrices(
            layout.in_order(training_set.described).withColumns(training_columns),
            layout,
        )
        return train_with_early_stopping(
            *gram_matrices,
            layout.input_places(),
            layout.emphasis(),
            self.patience,
            self.max_rounds,
            self.refit,
        )


# Candidate models for the forecasting job, followed by all types that can be saved and loaded.
FORECASTERS = {"RF": RandomForest, "GBT": BoostedTrees, "WINDOW": DirectWindow}
_FORECASTER_TYPES = {**FORECASTERS, "NEXT_DAY": SlidingWindow}


@dataclass(frozen=True)
class FittedForecaster:
    forecaster: Forecaster
    features: list[str]
    profiles: DataFrame
    model: Transformer | None

    def predict(self, periods_df: DataFrame, row_filter: Column) -> DataFrame:
        """Return ``predictions`` for periods of known series matching ``row_filter``; other rows only provide history.

        Predictions are non-negative and fall back to baseline units when there is no model.
        """
        inputs_df = self.forecaster.inputs(
            join_profiles(periods_df, self.profiles), self.features, row_filter
        )
        return self.relative_demand(inputs_df).select(
            *periods_df.columns, F.expr("prediction * usual AS predictions")
        )

    def relative_demand(self, inputs_df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, as a multiple of baseline units, to rows containing the model's inputs."""
        predictions_df = (
            inputs_df.withColumn("prediction", F.lit(1.0))
            if self.model is None
            else self.model.transform(inputs_df)
        )
        return predictions_df.withColumn(
            "prediction", F.greatest("prediction", F.lit(0.0))
        )

    def save(self, path: str) -> None:
        """Write the model, profiles and metadata to a new directory that ``load`` can read."""
        name = next(
            name
            for name, forecaster_cls in _FORECASTER_TYPES.items()
            if isinstance(self.forecaster, forecaster_cls)
        )
        PipelineModel([] if self.model is None else [self.model]).save(f"{path}/model")
        self.profiles.write.parquet(f"{path}/profiles")
        metadata = {
            "name": name,
            "settings": asdict(self.forecaster),
            "features": self.features,
        }
        files.write_text(
            self.profiles.sparkSession, f"{path}/forecaster.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedForecaster":
        metadata = json.loads(files.read_text(spark, f"{path}/forecaster.json"))
        stages = PipelineModel.load(f"{path}/model").stages
        forecaster = _FORECASTER_TYPES[metadata["name"]](**metadata["settings"])
        return cls(
            forecaster,
            metadata["features"],
            spark.read.parquet(f"{path}/profiles"),
            next(iter(stages), None),
        )

"""Spark ML wrappers for the forecasters, for use with ``ParamGridBuilder``, ``CrossValidator`` and pipelines."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, replace
from threading import Lock

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.functions.errors import ERROR_METRICS, error_metrics
from demandlake.models.demand import FittedForecaster, TreeForecaster
from demandlake.models.profiles import TrainingSet, tree_inputs, join_profiles
from demandlake.operators.joins import join_lookup, repartition_across_cores
from demandlake.scratch import materialize


class InputVectorCache:
    """Caches the input vectors of the last scored DataFrame for reuse by models fitted on the same training set."""

    def __init__(self, profiles_df: DataFrame, features: Sequence[str]):
        self._profiles = profiles_df
        self._features = features
        self._lock = Lock()
        self._periods = None
        self._tables = None

    def of(self, periods_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the periods with ``usual`` and ``input_no`` added, and a lookup table of ``inputs`` by ``input_no``.

        The join on the full vectors runs once, so each model only has to join on a compact surrogate key.
        """
        with self._lock:
            if periods_df is not self._periods:
                inputs = tree_inputs(self._features).alias("inputs")
                enriched_df = materialize(
                    join_profiles(periods_df, self._profiles).select(
                        *periods_df.columns, "usual", inputs
                    )
                )
                keyed_inputs_df = (
                    enriched_df.select("inputs")
                    .distinct()
                    .withColumn("input_no", F.monotonically_increasing_id())
                )
                lookup_df = materialize(keyed_inputs_df)
                enriched_df = materialize(
                    join_lookup(enriched_df, lookup_df, ["inputs"]).drop("inputs")
                )
                self._periods, self._tables = periods_df, (enriched_df, lookup_df)
            return self._tables


class ForecastModel(Model):
    """Adds a ``predictions`` column to periods, scoring each distinct input vector only once.

    The column's metadata holds ``candidate``, the model's index among those fitted together.
    """

    def __init__(
        self, fitted: FittedForecaster, stored: InputVectorCache, candidate: int
    ):
        super().__init__()
        self.fitted = fitted
        self._stored = stored
        self._candidate = candidate

    def _transform(self, periods_df: DataFrame) -> DataFrame:
        enriched_df, lookup_df = self._stored.of(periods_df)
        vectors_df = repartition_across_cores(lookup_df, "input_no").withColumn(
            "features", array_to_vector("inputs")
        )
        relative_demand_df = materialize(
            self.fitted.relative_demand(vectors_df).select("input_no", "prediction")
        )
        predictions = F.expr("prediction * usual").alias(
            "predictions", metadata={"candidate": self._candidate}
        )
        return join_lookup(enriched_df, relative_demand_df, ["input_no"]).select(
            *periods_df.columns, predictions
        )


class ForecastEstimator(Estimator):
    """Fits a tree forecaster to periods. Each hyperparameter is exposed as a ``Param`` of the same name."""

    def __init__(self, forecaster: TreeForecaster, features: Sequence[str]):
        super().__init__()
        self._forecaster = forecaster
        self._features = features
        for name in asdict(forecaster):
            setattr(self, name, Param(self, name, f"the forecaster's {name}"))
        # Spark ML caches a stage's params on first access, so reset the cache once they have all been added.
        self._params = None
        self._setDefault(**asdict(forecaster))

    def forecaster(self, extra: dict[Param, object] | None = None) -> TreeForecaster:
        param_map = self.extractParamMap(extra)
        return replace(
            self._forecaster,
            **{param.name: value for param, value in param_map.items()},
        )

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, ForecastModel]]:
        """Return a thread-safe iterator that fits each candidate in the consuming thread, on a shared training set."""
        training_set = TrainingSet(dataset)
        input_cache = InputVectorCache(training_set.profiles, self._features)

        def fit_candidate(candidate: int) -> tuple[int, ForecastModel]:
            fitted = self.forecaster(paramMaps[candidate]).fit(
                training_set, self._features
            )
            return candidate, ForecastModel(fitted, input_cache, candidate)

        return map(fit_candidate, range(len(paramMaps)))

    def _fit(self, dataset: DataFrame) -> ForecastModel:
        return next(self.fitMultiple(dataset, [{}]))[1]


class ForecastEvaluator(Evaluator):
    """Scores a ``ForecastModel``'s predictions against ``units`` with one of ``ERROR_METRICS``; empty input scores 0.

    ``CrossValidator`` doesn't keep per-fold metrics, so ``scores`` records each candidate's scores in evaluation order.
    """

    def __init__(self, metric_name: str = "mse"):
        super().__init__()
        if metric_name not in ERROR_METRICS:
            raise ValueError(
                f"unknown measure {metric_name!r}; choose from {', '.join(ERROR_METRICS)}"
            )
        self.measure, self.scores = metric_name, {}

    def isLargerBetter(self) -> bool:
        return False

    def _evaluate(self, dataset: DataFrame) -> float:
        score = (
            dataset.withColumn("actuals", F.col("units"))
            .agg(*error_metrics())
            .first()[self.measure]
            or 0.0
        )
        self.scores.setdefault(
            dataset.schema["predictions"].metadata.get("candidate"), []
        ).append(score)
        return score

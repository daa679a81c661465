"""Hyperparameter search for tree forecasters, using Spark ML's ``CrossValidator``."""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.models.demand import FittedForecaster, RandomForest, TreeForecaster
from demandlake.models.estimator import ForecastEstimator, ForecastEvaluator
from demandlake.operators.folds import FoldPolicy, assign_folds
from demandlake.operators.history import History
from demandlake.schemas import SERIES_KEYS, to_ddl
from demandlake.sources.bucketed import compute_bucket_count, materialize_bucketed

# Hyperparameter grid for the random forest.
FOREST_GRID = {
    "n_trees": range(200, 2001, 100),
    "max_depth": range(10, 111, 10),
    "max_features": (1, 3, 5),
    "min_split_share": (0.1, 0.2, 0.3, 0.4),
    "min_leaf_rows": (1, 2, 4),
    "bootstrap": (True, False),
}

SEARCHES = ("randomized", "exhaustive")

# Number of candidates fitted concurrently. Each holds its whole forest in memory.
PARALLELISM = 4

_SQL_TYPES = {bool: "boolean", int: "int", float: "double"}


@dataclass(frozen=True)
class SearchResult:
    """One row of scores per candidate, and the best model refitted on all rows (None if there was no data)."""

    scores: DataFrame
    model: FittedForecaster | None

    @property
    def best(self) -> TreeForecaster | None:
        return self.model and self.model.forecaster


def build_param_maps(
    estimator: ForecastEstimator,
    grid: Mapping[str, Sequence],
    strategy: str,
    n_candidates: int,
    seed: int,
) -> list[dict]:
    """Return param maps for the full ``grid``, or for up to ``n_candidates`` combinations sampled without replacement."""
    if strategy not in SEARCHES:
        raise ValueError(
            f"unknown search {strategy!r}; choose from {', '.join(SEARCHES)}"
        )
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder.addGrid(estimator.getParam(name), list(values))
    param_maps = builder.build()
    if strategy == "exhaustive":
        return param_maps
    return random.Random(seed).sample(param_maps, min(n_candidates, len(param_maps)))


def tune_hyperparameters(
    history: History,
    forecaster: TreeForecaster = RandomForest(),
    grid: Mapping[str, Sequence] = FOREST_GRID,
    policy: FoldPolicy = FoldPolicy(),
    strategy: str = "randomized",
    n_candidates: int = 10,
    metric: str = "mse",
    parallelism: int = PARALLELISM,
) -> SearchResult:
    """Cross-validate candidates from ``grid`` with an error ``metric``, using the same folds of ``history`` for each.

    Scores are reported in ``fold_<metric>`` and ``mean_<metric>``. Ties go to the first candidate.
    """
    spark = history.periods.sparkSession
    estimator = ForecastEstimator(forecaster, history.features)
    evaluator = ForecastEvaluator(metric)
    param_maps = build_param_maps(estimator, grid, strategy, n_candidates, policy.seed)
    param_fields = {name: _SQL_TYPES[type(values[0])] for name, values in grid.items()}
    score_fields = {
        f"fold_{metric}": "array<double>",
        f"mean_{metric}": "double",
        "is_best": "boolean",
    }
    schema = to_ddl(
        {"setting_no": "int", **param_fields, "n_rows": "bigint", **score_fields}
    )
    n_rows = history.periods.count()
    if not n_rows:
        return SearchResult(spark.createDataFrame([], schema), None)

    validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=param_maps,
        evaluator=evaluator,
        numFolds=policy.n_folds,
        foldCol="fold",
        parallelism=parallelism,
    )
    folds_df = assign_folds(
        history.periods, [*SERIES_KEYS, history.grain.period], policy, label="units"
    )
    folds_df = materialize_bucketed(
        folds_df, SERIES_KEYS, compute_bucket_count(spark, n_rows)
    )
    repeat_dfs = [
        folds_df.where(F.col("repeat_no") == repeat) for repeat in range(policy.repeats)
    ]
    best_models = {
        fitted.forecaster: fitted
        for fitted in (validator.fit(df).bestModel.fitted for df in repeat_dfs)
    }
    errors = [evaluator.scores[candidate] for candidate in range(len(param_maps))]
    best = min(range(len(param_maps)), key=lambda i: fmean(errors[i]))
    model = (
        best_models.get(estimator.forecaster(param_maps[best]))
        or estimator.fit(history.periods, param_maps[best]).fitted
    )
    scores = [
        (i + 1, *params.values(), n_rows, errors[i], fmean(errors[i]), i == best)
        for i, params in enumerate(param_maps)
    ]
    return SearchResult(spark.createDataFrame(scores, schema), model)

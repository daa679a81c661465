import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from demandlake.models import arima, tuning
from demandlake.models.demand import (
    BoostedTrees,
    DirectWindow,
    FittedForecaster,
    RandomForest,
    SlidingWindow,
)
from demandlake.models.estimator import ForecastEstimator
from demandlake.models.profiles import TrainingSet
from demandlake.models.training import find_best_round
from demandlake.operators.history import build_screened_history
from demandlake.plans import experiments
from demandlake.plans.forecast import ForecastJob, ForecastSettings
from demandlake.plans.inputs import read_external_features
from demandlake.queries import demand_sql, forecasts
from demandlake.queries.cabinets_sql import SERIES_DIRECTORY, forecastable_cabinets_sql
from demandlake.queries.ingest_sql import with_prepared_transactions
from demandlake.schemas import SERIES_KEYS
from demandlake.session import run_in_parallel
from demandlake.sources.tables import read_transactions
from tests.support import connect_duckdb, collect_sorted_rows, submit_selected_cases

SERIES_DAY_KEYS = [*SERIES_KEYS, "sale_day"]
PASSING_SERIES_SQL = f"(SELECT * FROM ({demand_sql.SPARSITY_SCREEN}) WHERE passes)"
SCREENED_DAYS_SQL = f"""
SELECT *, lag(units, 7) OVER (PARTITION BY device_name, barcode ORDER BY sale_day) AS week_before
FROM ({demand_sql.CHRONOLOGICAL_SPLIT}) JOIN {PASSING_SERIES_SQL} USING (device_name, barcode)"""

# Query name -> (filter for the days it must forecast, column identifying its variants, number of variants).
DAILY_FORECASTS = {
    "forecast_random_forest": ("split_name = 'test'", None, 1),
    "forecast_boosted_trees": ("split_name = 'test'", None, 1),
    "forecast_sliding_window": ("split_name = 'test'", None, 1),
    "forecast_expanding_cv": ("day_no > n_days - 3 * (n_days // 4)", None, 1),
    "weather_holiday_effect": ("split_name = 'test'", "feature_set", 4),
    "window_length_comparison": (
        "split_name = 'test' AND 85 * n_days // 100 > 28",
        "window_days",
        4,
    ),
}


def query_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(query).to_arrow_table().to_pandas()


def squared_errors(rows: pd.DataFrame) -> pd.Series:
    return (rows.actuals - rows.predictions) ** 2


def assert_beats_seasonal_naive(predictions: pd.DataFrame, days: pd.DataFrame) -> None:
    rows = predictions.merge(days, on=SERIES_DAY_KEYS, validate="one_to_one")
    assert len(rows) == len(predictions) == len(days) and rows.actuals.equals(
        rows.units
    )
    assert np.isfinite(rows.predictions).all() and (rows.predictions >= 0).all()
    series_groups = [group for _, group in rows.groupby(SERIES_KEYS)]
    beats_baseline = [
        squared_errors(group).mean() < ((group.units - group.week_before) ** 2).mean()
        for group in series_groups
    ]
    is_correlated = [
        len(group) > 1 and group.actuals.cov(group.predictions) > 0
        for group in series_groups
    ]
    assert np.mean(beats_baseline) > 0.8 and np.mean(is_correlated) > 0.8


@pytest.fixture(scope="module")
def daily_forecasts(request, spark, small_dir):
    return submit_selected_cases(
        request,
        "name",
        lambda name: getattr(forecasts, name)(spark, small_dir).toPandas(),
    )


@pytest.mark.parametrize("name", DAILY_FORECASTS)
def test_holdout_forecasts_beat_seasonal_naive(name, daily_forecasts, small_dir):
    day_filter, variant_col, n_variants = DAILY_FORECASTS[name]
    predictions = daily_forecasts[name].result()
    days = query_to_pandas(
        small_dir, f"SELECT * FROM ({SCREENED_DAYS_SQL}) WHERE {day_filter}"
    )
    variants = (
        [rows for _, rows in predictions.groupby(variant_col)]
        if variant_col
        else [predictions]
    )
    assert len({rows.predictions.sum() for rows in variants}) == n_variants
    for rows in variants:
        assert_beats_seasonal_naive(rows, days)
        assert not variant_col or np.allclose(
            rows.rmse, np.sqrt(squared_errors(rows).mean())
        )
    if "cv_score" in predictions:
        for _, rows in predictions.groupby(SERIES_KEYS):
            assert np.allclose(
                rows.cv_score, squared_errors(rows).groupby(rows.fold).mean().mean()
            )


def test_every_model_beats_seasonal_naive_overall(spark, small_dir):
    metrics = (
        forecasts.forecast_model_comparison(spark, small_dir)
        .toPandas()
        .set_index("model_name")
    )
    days = query_to_pandas(
        small_dir, f"SELECT * FROM ({SCREENED_DAYS_SQL}) WHERE split_name = 'test'"
    )
    assert metrics.mae["LAST_WEEK"] == pytest.approx(
        (days.units - days.week_before.clip(lower=0)).abs().mean()
    )
    assert (metrics.n_days == len(days)).all()
    assert (
        metrics.rmse[["RF", "GBT", "WINDOW"]] < 0.85 * metrics.rmse["LAST_WEEK"]
    ).all()


def test_weekly_forecasts_match_scale_of_actuals(spark, small_dir):
    holdout_sql = f"""
        SELECT * FROM ({demand_sql.WEEKLY_DEMAND_FEATURES}) SEMI JOIN {PASSING_SERIES_SQL} USING (device_name, barcode)
        QUALIFY row_number() OVER (PARTITION BY device_name, barcode ORDER BY week_end)
                > 85 * count(*) OVER (PARTITION BY device_name, barcode) // 100"""
    rows = (
        forecasts.forecast_weekly_grain(spark, small_dir)
        .toPandas()
        .merge(query_to_pandas(small_dir, holdout_sql), how="outer")
    )
    assert (
        rows.actuals.equals(rows.units)
        and 0.8 < rows.predictions.sum() / rows.actuals.sum() < 1.25
    )
    assert squared_errors(rows).mean() < 0.25 * (rows.actuals**2).mean()


def load_history(spark, data_dir: str):
    transactions_df = read_transactions(spark, data_dir)
    return build_screened_history(
        transactions_df, read_external_features(transactions_df, data_dir)
    )


@pytest.fixture(scope="module")
def history(spark, tiny_dir):
    return load_history(spark, tiny_dir)


def with_units(history, units_expr: str):
    return replace(
        history,
        periods=history.periods.withColumn("units", F.expr(units_expr).cast("bigint")),
    )


WINDOW_FORECASTERS = [SlidingWindow(), DirectWindow()]
FORECASTERS = [
    RandomForest(),
    RandomForest(min_split_share=0.1),
    BoostedTrees(n_trees=3),
    *WINDOW_FORECASTERS,
]


PRODUCT_GROUP_EXPR = "pmod(hash(barcode), 2)"
PAYDAY_EFFECT_EXPR = "if(day_of_month < 16, 3, 1)"


def test_best_round_is_first_minimum_before_early_stopping():
    assert [
        find_best_round([5, 4, 4, 6, 3, 3, 3, 3, 1], patience) for patience in (2, 3, 4)
    ] == [2, 5, 9]


def test_validation_split_uses_latest_training_periods_per_series(history):
    training_set = TrainingSet(with_units(history, "5").train)
    examples = training_set.pooled(history.features, validation_share=0.2)
    series_lengths = [
        n for (n,) in collect_sorted_rows(training_set.profiles, "last_step")
    ]
    assert (
        examples.n_periods
        == sum(n * 4 // 5 for n in series_lengths)
        == sum(series_lengths) - examples.n_held_back
    )


def test_random_forest_fits_all_trees_with_grid_hyperparameters(history):
    forest = RandomForest(**dict(zip(tuning.FOREST_GRID, (200, 110, 3, 0.4, 2, False))))
    model = forest.fit(TrainingSet(history.train), history.features).model
    assert (
        model.getNumTrees,
        model.getFeatureSubsetStrategy(),
        model.getBootstrap(),
    ) == (200, "3", False)
    assert (
        model.getMinWeightFractionPerNode() == 0.2
        and 3 <= max(tree.numNodes for tree in model.trees) <= 2 * 5 - 1
    )
    examples = TrainingSet(history.train).pooled(history.features)
    leaves_df = model.setLeafCol("leaves").transform(examples.rows)
    by_leaf = leaves_df.select(
        "n_periods", F.posexplode(vector_to_array("leaves"))
    ).groupBy("pos", "col")
    assert (
        min(n_rows for *_, n_rows in by_leaf.sum("n_periods").collect())
        >= 0.2 * examples.n_periods
    )
    with pytest.raises(ValueError, match="deeper than 30"):
        RandomForest(max_depth=31)


def test_arima_recovers_known_coefficients_and_extrapolates_trend_and_seasonality():
    shocks = np.random.default_rng(0).normal(size=3000)
    differences = np.convolve(
        np.convolve(shocks, [1, -0.6]), [1, 0, 0, 0, 0, 0, 0, -0.8]
    )[:3000]
    orders, coefficients = arima.fit_best_order(differences)
    assert orders[[1, 3]].all() and coefficients == pytest.approx(
        [0, -0.6, 0, -0.8], abs=0.06
    )
    series = np.arange(70) + np.tile([5, 3, 4, 4, 9, 0, 1], 10)
    assert arima.forecast(series[:50], 20)[0].tolist() == series[50:].tolist()
    assert all(
        np.isfinite(arima.forecast(series[:length], 3)[0]).all() for length in range(20)
    )


def test_arima_beats_seasonal_naive_from_last_training_week(spark, small_dir):
    days = (
        query_to_pandas(small_dir, SCREENED_DAYS_SQL)
        .sort_values("day_no")
        .assign(slot=lambda rows: rows.day_no % 7)
    )
    baseline = (
        days[days.split_name == "train"]
        .groupby([*SERIES_KEYS, "slot"])
        .units.last()
        .rename("repeated")
    )
    holdout = days[days.split_name == "test"].join(baseline, on=[*SERIES_KEYS, "slot"])
    predictions = forecasts.forecast_seasonal_arima(spark, small_dir).toPandas()
    assert_beats_seasonal_naive(
        predictions, holdout.assign(week_before=holdout.repeated)
    )


def test_randomized_search_samples_distinct_param_maps_from_grid():
    estimator = ForecastEstimator(RandomForest(), [])
    param_maps = tuning.build_param_maps(
        estimator, tuning.FOREST_GRID, "randomized", 10, seed=0
    )
    assert len({estimator.forecaster(param_map) for param_map in param_maps}) == 10
    assert all(
        value in tuning.FOREST_GRID[param.name]
        for param_map in param_maps
        for param, value in param_map.items()
    )
    with pytest.raises(ValueError, match="unknown search"):
        tuning.build_param_maps(estimator, tuning.FOREST_GRID, "annealing", 10, seed=0)


@pytest.fixture(scope="module")
def job_outputs(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("forecast"))
    training_result = ForecastJob(spark, small_dir, output_dir).train()
    inference_df = ForecastJob(spark, small_dir, output_dir).run("infer")
    eligible_days_sql = f"""SELECT * FROM ({SCREENED_DAYS_SQL}) JOIN ({SERIES_DIRECTORY}) USING (device_name, barcode)
                   SEMI JOIN ({forecastable_cabinets_sql(30)}) USING (device_name)"""
    days = query_to_pandas(small_dir, with_prepared_transactions(eligible_days_sql))
    return (
        output_dir,
        training_result.forecasts.toPandas(),
        training_result.summary.toPandas(),
        inference_df.toPandas(),
        days,
    )


def test_training_run(spark, job_outputs):
    output_dir, backtest, summary, _, days = job_outputs
    assert (
        sorted(summary.model_name) == ["GBT", "RF", "WINDOW"]
        and (summary.elapsed_seconds > 0).all()
    )
    for _, rows in backtest.groupby("model_name"):
        assert_beats_seasonal_naive(rows, days[days.split_name == "test"])
    assert len(
        backtest.merge(days, on=[*SERIES_DAY_KEYS, "product_name", "organization_id"])
    ) == len(backtest)
    for _, rows in backtest.groupby(["model_name", *SERIES_KEYS]):
        weekly_totals = (
            rows.groupby(["cal_year", "iso_week"])[["actuals", "predictions"]]
            .sum()
            .astype(float)
        )
        nonzero_totals = weekly_totals.replace(0, 0.1)
        assert np.allclose(
            rows.mean_squared_error, squared_errors(weekly_totals).mean()
        )
        assert np.allclose(
            rows.mape,
            (1 - nonzero_totals.predictions / nonzero_totals.actuals).abs().mean(),
        )
    assert spark.read.csv(f"{output_dir}/backtest", header=True).count() == len(
        backtest
    )


def test_inference_run(spark, job_outputs):
    output_dir, backtest, _, inference, days = job_outputs
    past, future = (
        inference[inference.is_predicted == flag] for flag in ("FALSE", "TRUE")
    )
    joined = past.merge(days, on=SERIES_DAY_KEYS, how="outer")
    assert (joined.actuals == joined.units).all() and len(past) == len(days)

    last_day = days.sale_day.max()
    assert (
        sorted({(day - last_day).days for day in future.sale_day})
        == [1, 2, 3, 4, 5, 6, 7]
        and last_day.isoweekday() == 7
    )
    assert (
        len(future) == 7 * days.groupby(SERIES_KEYS).ngroups
        and (future.actuals >= 0).all()
    )
    assert (
        0.7
        < future.actuals.sum() / (days[days.day_no > days.n_days - 28].units.sum() / 4)
        < 1.4
    )

    best_models = (
        backtest.sort_values(["mape", "model_name"])
        .groupby(SERIES_KEYS)
        .model_name.first()
    )
    assert (
        inference.model_name
        == inference.join(best_models.rename("best"), on=SERIES_KEYS).best
    ).all()
    assert spark.read.csv(f"{output_dir}/forecast", header=True).count() == len(
        inference
    )


def test_weekly_job_forecasts_series_missing_from_backtest(spark, tiny_dir, tmp_path):
    settings = ForecastSettings(
        models=["RF"], grain="W", cabinet_share=0.5, use_weather=False, horizon_days=14
    )
    backtest = (
        ForecastJob(spark, tiny_dir, str(tmp_path), settings).run("train").toPandas()
    )
    inference_df = ForecastJob(
        spark, tiny_dir, str(tmp_path), replace(settings, sparsity_level=0.95)
    ).run("infer")
    weeks_ahead = (
        inference_df.where("is_predicted = 'TRUE' AND weekday(sale_day) = 6")
        .toPandas()
        .groupby(SERIES_KEYS)
        .size()
    )
    assert (weeks_ahead == 2).all() and len(weeks_ahead) > backtest.groupby(
        SERIES_KEYS
    ).ngroups > 0


@pytest.mark.parametrize(
    "wrong",
    [{"models": ["ARIMA"]}, {"models": []}, {"grain": "H"}, {"grain": "W"}],
    ids=str,
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        ForecastSettings(**wrong)


def test_runs_are_logged_with_their_model_and_predictions(spark, tiny_dir, tmp_path):
    settings = ForecastSettings(models=["RF"], cabinet_share=0.5)
    [first_run] = experiments.run(spark, tiny_dir, str(tmp_path), settings).collect()
    [second_run] = experiments.run(
        spark, tiny_dir, str(tmp_path), replace(settings, min_days=9999)
    ).collect()
    assert collect_sorted_rows(experiments.read_runs(spark, str(tmp_path))) == [
        first_run,
        second_run,
    ]
    assert (second_run.n_series, second_run.mean_cv_error) == (0, None)

    run_dir = f"{tmp_path}/runs/{first_run.run_id}"
    saved_model = FittedForecaster.load(spark, f"{run_dir}/models/RF")
    assert saved_model.forecaster == RandomForest(**json.loads(first_run.model_params))
    cv_scores = (
        pd.read_parquet(f"{run_dir}/cross_validation")
        .groupby(SERIES_KEYS)
        .cv_score.first()
    )
    holdout = (
        spark.read.csv(f"{run_dir}/backtest", header=True, escape='"')
        .toPandas()
        .groupby(SERIES_KEYS)
        .first()
    )
    assert (first_run.n_series, first_run.mean_cv_error) == (
        len(cv_scores),
        pytest.approx(cv_scores.mean()),
    )
    assert first_run.mean_mse_error_aggregated == pytest.approx(
        holdout.mean_squared_error.astype(float).mean()
    )


def test_candidate_scoring_does_not_shuffle_feature_vectors(
    history, nothing_fits_a_broadcast, capsys
):
    model = ForecastEstimator(RandomForest(n_trees=2), history.features).fit(
        history.train
    )
    scored_df = model.transform(history.periods)
    scored_df.explain("formatted")
    assert "inputs#" not in capsys.readouterr().out
    expected_df = model.fitted.predict(history.periods, F.lit(True))
    assert collect_sorted_rows(
        scored_df, *SERIES_DAY_KEYS, "predictions"
    ) == collect_sorted_rows(expected_df, *SERIES_DAY_KEYS, "predictions")

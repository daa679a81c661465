"""Tests for multi-horizon forecasts: data leakage, early stopping and accuracy."""

from functools import partial

import numpy as np
import pytest
from demandlake.models.horizon_regression import train_with_early_stopping
from demandlake.models.intervals import calibrate
from demandlake.models.profiles import is_validation
from demandlake.plans.horizons import (
    HorizonSettings,
    IntervalSettings,
    backtest_horizons,
    forecast_intervals,
)
from demandlake.schemas import SERIES_KEYS
from demandlake.session import run_in_parallel
from tests.support import collect_sorted_rows
from tests.test_forecast import (
    SCREENED_DAYS_SQL,
    assert_beats_seasonal_naive,
    query_to_pandas,
    load_history,
    squared_errors,
)

# Low-frequency sine wave with a per-series phase, which can only be inferred from the lag window.
SINE_DEMAND_EXPR = "300 + 20 * sin(step_no / 4 + pmod(hash(barcode), 100))"


@pytest.fixture(scope="module")
def history(spark, tiny_dir):
    return load_history(spark, tiny_dir)


@pytest.fixture(scope="module")
def days(small_dir):
    return query_to_pandas(small_dir, SCREENED_DAYS_SQL)


@pytest.fixture(scope="module")
def published(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("ahead"))
    jobs = [
        partial(job, spark, small_dir, output_dir)
        for job in (backtest_horizons, forecast_intervals)
    ]
    return {
        name: df.toPandas()
        for tables in run_in_parallel(spark, jobs)
        for name, df in tables.items()
    }


@pytest.mark.parametrize("horizon", range(1, 8))
def test_every_horizon_covers_holdout_days_and_beats_seasonal_naive(
    published, days, horizon
):
    rows = (
        published["horizon_forecasts"]
        .query("horizon == @horizon")
        .reset_index(drop=True)
    )
    assert_beats_seasonal_naive(
        rows, days[days.day_no - horizon >= days.n_days * 85 // 100]
    )
    assert {lead_time.days for lead_time in rows.sale_day - rows.origin_day} == {
        horizon
    }
    [metrics] = published["horizon_errors"].query("horizon == @horizon").itertuples()
    assert metrics.rmse == pytest.approx(
        np.sqrt(squared_errors(rows).mean())
    ) and np.allclose(rows.rmse, metrics.rmse)
    assert metrics.mae == pytest.approx((rows.actuals - rows.predictions).abs().mean())
    assert np.allclose(rows.mae, metrics.mae)


def test_training_stops_five_rounds_after_best_round(published):
    rounds = published["training_rounds"].set_index("round_no").sort_index()
    assert (
        rounds.index[rounds.is_kept].tolist()
        == [rounds.validation_error.idxmin()]
        == [len(rounds) - 5]
    )


def test_training_converges_to_least_squares_and_refit_uses_all_examples():
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [
            rng.normal(size=(400, 4)) * [1, 10, 0.1, 3] + 2000,
            np.full(400, 5.0),
            np.ones(400),
        ]
    )
    labels = features[:, :4] @ [1, -2, 30, 0.5] + rng.normal(size=400) * 0.01
    train_gram, validation_gram = (
        split.T @ split for split in np.split(np.column_stack([features, labels]), 2)
    )
    for refit, n_rows in [(False, 200), (True, 400)]:
        model = train_with_early_stopping(
            train_gram,
            validation_gram,
            np.array([[0, 1, 2, 3, 4]]),
            np.ones(5),
            5,
            50,
            refit,
        )
        expected = features @ np.linalg.lstsq(features[:n_rows], labels[:n_rows])[0]
        assert features @ model.getOrDefault("coefficients")[0] == pytest.approx(
            expected, abs=1e-4
        )


def test_intervals_meet_nominal_coverage_and_beat_training_quantiles(published, days):
    holdout = published["tested_intervals"].merge(
        days[days.split_name == "test"], how="outer"
    )
    [coverage] = published["interval_coverage"].itertuples()
    assert (
        holdout.actuals.equals(holdout.units)
        and (holdout.lower_units.between(0, holdout.upper_units)).all()
    )
    assert coverage.share_below == pytest.approx(
        (holdout.actuals < holdout.lower_units).mean()
    )
    assert coverage.share_below < 0.13 and 0.06 < coverage.share_above < 0.13

    def interval_score(lower, upper) -> float:
        return (
            upper
            - lower
            + 10 * (holdout.actuals - holdout.actuals.clip(lower, upper)).abs()
        ).mean()

    quantiles = (
        days[days.split_name == "train"].groupby(SERIES_KEYS).units.quantile([0.1, 0.9])
    )
    baseline = holdout.join(quantiles.unstack(), on=SERIES_KEYS)
    assert interval_score(
        holdout.lower_units, holdout.upper_units
    ) < 0.95 * interval_score(baseline[0.1], baseline[0.9])

    future = published["next_intervals"]
    assert sorted({(day - days.sale_day.max()).days for day in future.sale_day}) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    assert len(future) == 7 * days.groupby(SERIES_KEYS).ngroups
    growth = days[days.day_no > days.n_days - 14].units.mean() / holdout.units.mean()
    assert future.upper_units.mean() / holdout.upper_units.mean() == pytest.approx(
        growth, rel=0.2
    )


def test_large_forecasts_get_relatively_narrow_intervals(spark):
    units_expr = "if(id % 2 = 0, id div 2 % 3, 90 + id div 2 % 21) AS units"
    validation_df = spark.range(4200).selectExpr(
        "double(if(id % 2 = 0, 1, 100)) AS predictions", units_expr
    )
    forecasts_df = spark.createDataFrame(
        [(0.0,), (1.0,), (200.0,)], "predictions double"
    )
    bounds = collect_sorted_rows(
        forecasts_df.select(*calibrate(validation_df, 0.1, 0.9).bounds())
    )
    assert np.allclose(bounds, [(0, 0), (0, 2), (184, 216)])


@pytest.mark.parametrize(
    "wrong",
    [{"days_ahead": 0}, {"validation_share": 0}, {"lower_quantile": 0.95}],
    ids=str,
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        (IntervalSettings if "lower_quantile" in wrong else HorizonSettings)(**wrong)

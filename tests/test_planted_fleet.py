"""End-to-end tests of the model queries on a small synthetic fleet with known patterns and dirty data."""

import random
from datetime import timedelta

import numpy as np
import pytest

from demandlake.queries import catalog
from tests.support import (
    DEFAULT_ORDER_LINE,
    at,
    make_order_lines,
    submit_selected_cases,
    write_tables,
)

# Each product sells at a fixed hour: about two units a day in top cabinets, and almost none on weekends or holidays.
SELLING_HOURS = {"bagel": 7, "soup": 12, "cake": 15, "pizza": 19}
DAYS = [at("2022-01-03") + timedelta(n) for n in range(143)]
HOLIDAYS = DAYS[2::9]


def generate_synthetic_lines(rng: random.Random) -> list[dict]:
    lines = []
    for cabinet in range(10):
        for day in DAYS:
            is_low_demand = day.weekday() >= 5 or day in HOLIDAYS
            sale_probability = (0.05 if is_low_demand else 0.8) * (
                1 if cabinet < 4 else 0.05
            )
            for name, hour in SELLING_HOURS.items():
                product = {
                    "barcode": name,
                    "product_name": name.title(),
                    "name_clean": name,
                }
                line = {
                    "device_name": f"cabinet {cabinet}",
                    "sold_at": day + timedelta(hours=hour),
                    **product,
                }
                lines += [
                    dict(line) for _ in range(3) if rng.random() < sale_probability
                ]
    for column in [*DEFAULT_ORDER_LINE, "sold_at", "order_id"]:
        for line in rng.sample(lines, 20):
            line[column] = None
    for line in rng.sample(lines, 20):
        line["total_count"] = -1
    lines = make_order_lines(lines)
    return lines + rng.sample(lines, 50)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    rng = random.Random(2)
    readings = [
        {
            "observed_at": f"{d:%F} 12:00:00Z",
            "country": "Northland",
            "temperature": rng.random(),
        }
        for d in DAYS
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("planted"),
        cabinet_transactions=generate_synthetic_lines(rng),
        weather_readings=[*rng.sample(readings, 100), {}],
        holiday_calendar=[
            *({"country": "Northland", "holiday_date": f"{d:%F}"} for d in HOLIDAYS),
            {},
        ],
    )
    return submit_selected_cases(
        request, "name", lambda name: catalog()[name](spark, data_dir).toPandas()
    )


@pytest.mark.parametrize(
    "name",
    [
        "forecast_random_forest",
        "forecast_boosted_trees",
        "forecast_sliding_window",
        "forecast_backtest_job",
    ],
)
def test_forecasts_capture_synthetic_demand_pattern(name, results):
    rows = results[name].result()
    assert set(rows.barcode) == set(SELLING_HOURS) and rows.notna().all(axis=None)
    assert ((rows.actuals - rows.predictions) ** 2).mean() < 0.45 * rows.actuals.var()


@pytest.mark.parametrize("name", ["weather_holiday_effect"])
def test_holiday_features_reduce_rmse_and_random_weather_does_not(name, results):
    rmse = results[name].result().groupby("feature_set").rmse.first()
    assert rmse[["holidays", "both"]].max() < 0.9 * rmse[["calendar", "weather"]].min()


@pytest.mark.parametrize("name", ["forecast_next_week_job"])
def test_next_week_forecast_predicts_low_weekend_demand(name, results):
    daily_means = (
        results[name]
        .result()
        .query("is_predicted == 'TRUE'")
        .groupby("sale_day")
        .actuals.mean()
        .tolist()
    )
    assert (
        len(daily_means) == 7
        and max(daily_means[5:]) < 0.5
        and np.median(daily_means[:5]) > 1.8
    )


@pytest.mark.parametrize("name", ["forest_parameter_search"])
def test_full_search_finds_hyperparameters_that_explain_most_variance(name, results):
    scores = results[name].result()
    assert (
        scores.setting_no.tolist() == list(range(1, 11))
        and (scores.fold_mse.map(len) == 3).all()
    )
    # The variance of daily units is about 1.6, of which about 0.5 is irreducible noise.
    assert scores[scores.is_best].mean_mse.item() == scores.mean_mse.min() < 0.65

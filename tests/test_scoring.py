from demandlake.operators import scoring
from tests.support import at, day, collect_sorted_rows, table, transactions


def forecast_log(spark, overrides: list[dict]):
    defaults = {
        "issued_at": at("2022-03-01"),
        "model_name": "m",
        "device_name": "Lobby",
        "barcode": "001",
        "target_date": day("2022-03-06"),
    }
    return table(
        spark,
        "forecast_log",
        [
            {"forecast_id": n, **defaults, **override}
            for n, override in enumerate(overrides)
        ],
    )


def test_selects_latest_non_null_forecast(spark):
    log_rows = [
        {"predicted_units": 1.0},
        {"predicted_units": -2.0},
        {"predicted_units": 3.0, "issued_at": at("2022-02-01")},
        {"predicted_units": None, "issued_at": at("2022-03-05")},
    ]
    assert collect_sorted_rows(
        scoring.get_latest_forecasts(forecast_log(spark, log_rows)), "predictions"
    ) == [(0.0,)]


def test_week_splits_at_year_boundary_and_model_ties_break_by_name(spark):
    days = [day("2021-12-31"), day("2022-01-01"), day("2022-01-02")]
    log_rows = [
        {"model_name": name, "target_date": d, "predicted_units": 1.0}
        for name in ("b", "a")
        for d in days
    ]
    sales_df = transactions(
        spark, [{"sold_at": "2021-12-31"}, {"sold_at": "2022-01-02", "total_count": 2}]
    )
    errors_df = scoring.compute_weekly_errors(
        scoring.join_forecasts_with_actuals(forecast_log(spark, log_rows), sales_df)
    )
    assert collect_sorted_rows(errors_df, "n_weeks", "mape") == [(2, 0.0)] * 2
    assert collect_sorted_rows(
        scoring.select_best_models(errors_df), "model_name", "n_models"
    ) == [("a", 2)]


def test_product_sample_depends_on_seed_not_duplicates_or_partitioning(spark):
    distinct_df = spark.range(40).selectExpr("string(id) AS barcode")
    skewed_df = distinct_df.union(spark.range(900).selectExpr("'7'")).repartition(5)
    assert (
        scoring.sample_products(distinct_df)
        == scoring.sample_products(skewed_df)
        != scoring.sample_products(distinct_df, seed=1)
    )


def test_weekly_surplus_and_cabinet_errors_match_expected_values(spark):
    forecasts = {
        ("m", "001"): 3.0,
        ("n", "001"): 6.0,
        ("m", "002"): 1.0,
        ("n", "002"): 2.0,
    }
    log_rows = [
        {"model_name": name, "barcode": barcode, "predicted_units": units}
        for (name, barcode), units in forecasts.items()
    ]
    sales_df = transactions(
        spark, [{"total_count": 2}, {"barcode": "002", "total_count": 4}]
    )
    scored_df = scoring.join_forecasts_with_actuals(
        forecast_log(spark, log_rows), sales_df
    )
    assert collect_sorted_rows(scoring.compute_weekly_surplus(scored_df)) == [
        ("Lobby", day("2022-03-06"), 2, 5.0, 6, 1.0, 2.0)
    ]
    cabinet_errors_df = scoring.compute_cabinet_errors(
        scoring.compute_weekly_errors(scored_df)
    )
    assert collect_sorted_rows(
        cabinet_errors_df,
        "model_name",
        "n_series",
        "mean_mae",
        "std_mae",
        "mean_mse",
        "std_mse",
        "mean_mape",
    ) == [
        ("m", 2, 2.0, 1.0, 5.0, 4.0, 0.625),
        ("n", 2, 3.0, 1.0, 10.0, 6.0, 1.25),
    ]

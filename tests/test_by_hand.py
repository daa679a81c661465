"""Test reports against hand-computed values on small inputs, so the reference SQL is not their only check."""

import math

import pytest

from demandlake.operators import features, hybrid, offers, scoring, series, windows
from demandlake.operators.purchases import assign_single_cluster
from demandlake.plans.neighbour_backtest import compute_hit_rates
from tests.support import day, collect_sorted_rows, transactions


def test_hourly_features(spark):
    sales = [
        {"sold_at": "2022-01-01 18:10", "total_count": 3},
        {"sold_at": "2022-01-01 18:50", "total_count": -1},
    ]
    [row] = features.build_hourly_features(
        series.aggregate_hourly_sales(transactions(spark, sales))
    ).collect()
    assert (row.units, row.sale_hour, row.cal_year, row.iso_week) == (2, 18, 2022, 52)
    assert (row.week_day, row.is_weekend, row.month_sin) == (5, 1, 0.5)
    assert row.hour_sin == pytest.approx(math.sin(2 * math.pi * 18 / 8760))


def test_multivariate_windows_are_scaled_by_training_days_only(spark):
    sales = [
        {"sold_at": f"2022-03-0{n}", "total_count": units}
        for n, units in [(3, 2), (4, 4), (6, 10)]
    ]
    daily_features = features.build_series_features(
        series.aggregate_daily_sales(transactions(spark, sales)), day("2022-03-06")
    )
    windows_df = windows.multivariate_windows(
        daily_features, ["week_day", "cal_year"], length=2, train_share=0.75
    )
    assert collect_sorted_rows(
        windows_df, "sale_day", "split_name", "history", "label"
    ) == [
        (day("2022-03-05"), "train", [[0, 0, 0.5], [0.5, 0, 1]], 0),
        (day("2022-03-06"), "test", [[0.5, 0, 1], [1, 0, 0]], 2.5),
    ]


def test_daily_errors(spark):
    scored = spark.createDataFrame(
        [
            ("m", "Lobby", "001", actual, predicted)
            for actual, predicted in [(0, 1.0), (4, 0.0), (2, 3.0)]
        ],
        [*scoring.MODEL_SERIES_KEYS, "actuals", "predictions"],
    )
    [errors] = collect_sorted_rows(
        scoring.compute_daily_errors(scored),
        "n_days",
        "mae",
        "mse",
        "mape",
        "tolerance_rate",
    )
    assert errors == pytest.approx((3, 2, 6, (0.9 / 0.1 + 3.9 / 4 + 1 / 2) / 3, 2 / 3))


def make_purchases(spark, baskets: dict[str, str], sold_at: str = "2022-01-01"):
    purchases = [
        (customer, name)
        for customer, names in baskets.items()
        for name in names.split()
    ]
    lines = [
        {
            "customer_id": customer,
            "name_clean": name,
            "sold_at": sold_at,
            "order_id": None,
        }
        for customer, name in purchases
    ]
    return assign_single_cluster(transactions(spark, lines))


def test_offer_matrix_indexes_by_name_and_deduplicates_interactions(spark):
    matrix = offers.build_offer_matrix(
        offers.interactions(make_purchases(spark, {"bo": "tea tea bun", "Cy": "tea"})),
        0,
    )
    cells = collect_sorted_rows(
        offers.to_coordinate_format(matrix),
        "offer",
        "customer_id",
        "offer_index",
        "customer_index",
    )
    assert cells == [("bun", "bo", 0, 1), ("tea", "Cy", 1, 0), ("tea", "bo", 1, 1)]
    assert collect_sorted_rows(offers.matrix_sparsity(matrix)) == [(2, 2, 3, 0.25)]


def test_diversity_counts_distinct_offers_and_products(spark):
    rows = [(0, ["a + b", "c", "unreached"], ["d", "e"]), (0, ["a + b"], ["f"])]
    lists = spark.createDataFrame(rows, ["cluster_id", "item_list", "content_list"])
    diversity = collect_sorted_rows(
        hybrid.compute_list_diversity(lists, k=2), "strategy", "n_offers", "n_products"
    )
    assert diversity == [("collaborative", 2, 3), ("content", 3, 3), ("hybrid", 3, 4)]


def test_hit_rate_counts_products_whose_neighbour_is_purchased_later(spark):
    """Ann co-purchases tea and a bun, so Bo's later bun is a hit. Cy's and Di's jam has no co-purchase neighbour."""
    train_df = make_purchases(
        spark, {"ann": "tea bun", "bo": "tea", "cy": "jam", "di": "jam", "ed": "bun"}
    )
    test_df = make_purchases(
        spark, {"ann": "tea", "bo": "bun", "cy": "tea", "newcomer": "tea"}, "2022-03-01"
    )
    rates = {
        method: tuple(metrics)
        for method, *metrics in compute_hit_rates(train_df.union(test_df)).collect()
    }
    assert rates["jaccard"] == rates["cosine"] == (2, 1, 1, 0.5)
    assert rates["content"] == rates["hybrid"] == (2, 2, 2, 1.0)

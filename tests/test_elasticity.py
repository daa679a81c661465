"""Test price elasticities against a reference Poisson regression with a fixed effect for each series."""

import math

import numpy as np
import pandas as pd
import pytest

from demandlake.models.elasticity import estimate_price_elasticities
from demandlake.queries import pricing
from demandlake.queries.ingest_sql import PREPARE_TRANSACTIONS
from demandlake.schemas import SERIES_KEYS
from tests.support import (
    write_dirty_copy,
    connect_duckdb,
    collect_sorted_rows,
    transactions,
)


def reference_elasticities(data_dir: str) -> list[tuple]:
    valid_filter = "total_count > 0 AND price > 0 AND device_name || barcode || category || sold_at IS NOT NULL"
    lines = (
        connect_duckdb(data_dir)
        .sql(
            f"FROM ({PREPARE_TRANSACTIONS}) WHERE {valid_filter} ORDER BY sold_at, line_id"
        )
        .df()
    )
    by_category, results = {}, []
    for _, series_lines in lines.groupby(SERIES_KEYS):
        daily_sales = (
            series_lines.resample("D", on="sold_at")
            .agg({"total_count": "sum", "price": "last"})
            .ffill()
        )
        if daily_sales.price.nunique() > 1:
            by_category.setdefault(series_lines.category.mode()[0], []).append(
                daily_sales
            )
    for category, series in sorted(by_category.items()):
        daily_sales = pd.concat(series, keys=range(len(series)))
        units = daily_sales.total_count.to_numpy(float)
        features = np.column_stack(
            [
                np.eye(len(series))[daily_sales.index.get_level_values(0)],
                np.log(daily_sales.price),
            ]
        )
        coefficients = np.log(
            [*(series_df.total_count.mean() for series_df in series), 1]
        )
        for _ in range(200):
            means = np.exp(features @ coefficients)
            covariance = np.linalg.inv(features.T * means @ features)
            coefficients += 0.5 * covariance @ features.T @ (units - means)
        estimates = [
            pytest.approx(value, abs=2e-6)
            for value in (coefficients[-1], covariance[-1, -1] ** 0.5)
        ]
        results.append(
            (category, len(series), len(daily_sales), units.sum(), *estimates)
        )
    return results


def test_matches_fixed_effects_poisson_regression(spark, tiny_dir, tmp_path):
    data_dir = write_dirty_copy(tiny_dir, tmp_path)
    expected = reference_elasticities(data_dir)
    assert (
        collect_sorted_rows(pricing.price_elasticity_job(spark, data_dir)) == expected
        and len(expected) > 2
    )


def test_matches_hand_computed_values_with_zero_sales_days(spark):
    lines = [
        {"sold_at": "2022-01-01 08:00", "price": 9.0, "category": "Other"},
        {"sold_at": "2022-01-01 09:00", "price": 2.02, "total_count": 3},
        {"sold_at": "2022-01-11", "price": 1.996, "total_count": 40},
        {"sold_at": "2022-02-01", "price": 0.004},
        {"sold_at": "2022-02-01", "total_count": -1},
        {"barcode": "one price"},
    ]
    log_price_ratio = math.log(2.02 / 2)
    estimates = [
        pytest.approx(value / log_price_ratio, abs=1e-6)
        for value in (math.log(0.4 / 40), math.sqrt(1 / 4 + 1 / 40))
    ]
    assert collect_sorted_rows(
        estimate_price_elasticities(transactions(spark, lines))
    ) == [("Drinks", 1, 11, 44, *estimates)]

from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from demandlake.functions import calendar, errors, exact
from tests.support import at, day, collect_sorted_rows, transactions


def test_calendar_features_match_python_over_seven_years(spark):
    dates_df = spark.range(2557).selectExpr("date_add(date'2019-12-25', int(id)) AS d")
    features_df = dates_df.withColumns(calendar.calendar_features("d")).withColumns(
        {
            "w": calendar.monday_week_number("d"),
            "monday": calendar.week_start("d"),
            "sunday": calendar.week_end("d"),
        }
    )
    for row in features_df.collect():
        assert (row.cal_year, row.iso_week, row.week_day) == (
            row.d.year,
            row.d.isocalendar().week,
            row.d.weekday(),
        )
        assert (row.w, row.is_weekend) == (row.d.strftime("%W"), row.d.weekday() >= 5)
        assert (
            row.monday
            == row.d - timedelta(row.d.weekday())
            == row.sunday - timedelta(6)
        )


def test_wall_clock_times_ignore_daylight_saving(spark):
    # 02:30 on this date falls in the DST gap of the test session's time zone.
    line_df = transactions(
        spark,
        [{"sold_at": "2022-03-13 02:30:00", "received_at": at("2022-03-14 02:45:00")}],
    )
    elapsed_days = calendar.elapsed_days(F.col("sold_at"), F.col("received_at"))
    assert line_df.select(calendar.hour_start("sold_at"), elapsed_days).first() == (
        at("2022-03-13 02:00:00"),
        1,
    )


def test_elapsed_days_counts_full_24_hour_periods_not_calendar_days(spark):
    line_df = transactions(
        spark,
        [{"sold_at": "2021-01-01 23:00:00", "received_at": at("2021-01-03 01:00:00")}],
    )
    assert (
        line_df.select(
            calendar.elapsed_days(F.col("sold_at"), F.col("received_at"))
        ).first()[0]
        == 1
    )


def test_year_and_week_pairs_calendar_year_with_iso_week_at_year_boundary(spark):
    new_year_df = spark.createDataFrame([(day("2022-01-01"),)], "d date").withColumns(
        calendar.year_and_week("d")
    )
    assert collect_sorted_rows(new_year_df, "cal_year", "iso_week") == [(2022, 52)]


def test_cents_rounds_half_away_from_zero(spark):
    expected = {0.125: 13, -0.125: -13, 0.29: 29, -1.15: -115, 0.0: 0, None: None}
    expected |= {1.005: 101, 0.285: 29, 2.675: 268, -1.005: -101, 1.0049999: 100}
    amounts_df = spark.createDataFrame([(amount,) for amount in expected], "x double")
    assert dict(amounts_df.select("x", exact.cents("x")).collect()) == expected


def test_floor_share_avoids_floating_point_error(spark):
    assert int(180 * 0.35) == 62
    shares_df = spark.range(500).select("id", exact.floor_share(F.col("id"), 0.35))
    assert all(share == n * 35 // 100 for n, share in shares_df.collect())
    assert (
        spark.range(1).select(exact.floor_share(F.lit(3 * 10**12), 1 / 3)).first()[0]
        == 10**12
    )


def test_division_rounds_half_to_even(spark):
    quotients_df = spark.range(-40, 40).select(
        "id", exact.divide_half_even(F.col("id"), F.lit(6))
    )
    assert all(
        quotient == round(Fraction(n, 6)) for n, quotient in quotients_df.collect()
    )


@pytest.mark.parametrize(
    ("actual", "predicted", "mape", "tolerated"),
    [(0, 0.0, 0, 1), (0, 1.0, 9, 1), (0, 2.0, 19, 0), (-2, 9.0, 5.5, 1)],
)
def test_error_metrics_handle_zero_and_negative_actuals(
    spark, actual, predicted, mape, tolerated
):
    scored_df = spark.createDataFrame(
        [(actual, predicted)], "actuals bigint, predictions double"
    )
    row = scored_df.agg(
        errors.tolerance_rate().alias("rate"), *errors.error_metrics()
    ).first()
    assert (row.mape, row.rate, row.mae) == (
        pytest.approx(mape),
        tolerated,
        abs(actual - predicted),
    )


def test_confidence_thresholds_are_inclusive_despite_floating_point_error(spark):
    mape_df = spark.createDataFrame(
        [(0.1 + 0.2,), (0.31,), (0.70,), (0.71,)], "mape double"
    )
    labels = [
        row[0].split("_")[0]
        for row in mape_df.select(errors.confidence_label("mape")).collect()
    ]
    assert labels == ["high", "medium", "medium", "low"]

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from demandlake.operators import series
from demandlake.operators.cabinets import get_cabinet_countries
from demandlake.operators.features import (
    Surroundings,
    build_future_features,
    build_series_features,
)
from demandlake.operators.guards import DataQualityError
from demandlake.operators.windows import univariate_windows
from tests.support import at, day, collect_sorted_rows, transactions

SUNDAY = day("2022-03-06")


def make_daily_series(spark, units: list[int | None]):
    """Build transactions for one daily series ending on SUNDAY. None marks a day with no transactions."""
    start = at("2022-03-06 12:00:00") - timedelta(len(units) - 1)
    lines = [
        {"sold_at": start + timedelta(n), "total_count": u}
        for n, u in enumerate(units)
        if u is not None
    ]
    return transactions(spark, lines)


def test_gaps_are_filled_through_sunday_before_as_of_date(spark):
    lines_df = make_daily_series(
        spark, [2, None, None, None, None, -1, None, None, None, 5]
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            series.build_daily_demand(lines_df, day("2022-03-02")), "sale_day", "units"
        )
    ] == [2, 0, 0]
    extended_rows = collect_sorted_rows(
        series.build_daily_demand(lines_df, day("2022-03-16")), "sale_day", "units"
    )
    assert (
        len(extended_rows),
        extended_rows[-1][0],
        sum(units for _, units in extended_rows),
    ) == (17, day("2022-03-13"), 6)


def test_fill_gaps_rejects_duplicate_dates(spark):
    sales_df = series.aggregate_daily_sales(make_daily_series(spark, [1, 2]))
    with pytest.raises(PySparkException, match="holds a period twice"):
        series.fill_gaps(sales_df.union(sales_df), SUNDAY).collect()


def test_weeks_are_labelled_by_week_ending_sunday(spark):
    sales_df = series.aggregate_daily_sales(
        make_daily_series(
            spark, [4] + [None] * 7 + [1, None, None, None, None, None, 2]
        )
    )
    weeks = collect_sorted_rows(
        build_series_features(sales_df, SUNDAY, grain="W"), "week_end", "units"
    )
    assert weeks == [(day("2022-02-20"), 4), (day("2022-02-27"), 0), (SUNDAY, 3)]


def test_seven_days_split_into_five_train_and_two_test(spark):
    daily_df = series.fill_gaps(
        series.aggregate_daily_sales(make_daily_series(spark, [1] * 7)), SUNDAY
    ).withColumn("s", series.split_name())
    assert [name for _, name in collect_sorted_rows(daily_df, "step_no", "s")] == [
        "train"
    ] * 5 + ["test"] * 2


def test_expanding_folds_grow_training_window(spark):
    folds_df = series.build_expanding_folds(
        series.aggregate_daily_sales(make_daily_series(spark, [1] + [None] * 8 + [3])),
        SUNDAY,
    )
    assert collect_sorted_rows(folds_df, "train_days", "test_days", "test_units") == [
        (4, 2, 0),
        (6, 2, 0),
        (8, 2, 3),
    ]


@pytest.mark.parametrize(
    ("units", "zeros_only", "expected"),
    [
        ([0, None, None, 5, None, 1], False, (0.75, 0.5, True)),
        ([2, 2, 2, 2, None, 1], False, (1.0, 0.5, False)),
        ([2, 2, 2, 2, None, 1], True, (0.0, 0.5, True)),
    ],
)
def test_sparsity_screen_computes_modal_share(spark, units, zeros_only, expected):
    criteria = series.ScreeningCriteria(
        min_days=5, train_share=0.7, zeros_only=zeros_only
    )
    screened_df = series.apply_sparsity_screen(
        series.aggregate_daily_sales_with_times(make_daily_series(spark, units)),
        SUNDAY,
        criteria,
    )
    assert collect_sorted_rows(
        screened_df, "train_modal_share", "test_modal_share", "passes"
    ) == [expected]


def test_history_window_does_not_leak_label(spark):
    daily_df = series.fill_gaps(
        series.aggregate_daily_sales(make_daily_series(spark, list(range(10)))), SUNDAY
    )
    windows = collect_sorted_rows(
        univariate_windows(daily_df, length=3), "label", "history"
    )
    assert len(windows) == 7
    assert windows[0] == (0.0, [-0.75, -0.5, -0.25]) and windows[-1] == (
        1.5,
        [0.75, 1.0, 1.25],
    )


@pytest.fixture(scope="module")
def setting(spark):
    lines_df = make_daily_series(spark, [1, 1])
    weather_df = spark.createDataFrame(
        [(SUNDAY, "Northland", 4.5, None)],
        "weather_date date, country string, temperature double, humidity double",
    )
    holidays_df = spark.createDataFrame(
        [("Northland", "03-05")] * 2, "country string, month_day string"
    )
    return (
        series.aggregate_daily_sales(lines_df),
        get_cabinet_countries(lines_df),
        weather_df,
        holidays_df,
    )


def test_weather_and_holiday_features_are_enabled_independently(setting):
    sales_df, countries_df, weather_df, holidays_df = setting
    with_weather = build_series_features(
        sales_df, SUNDAY, Surroundings(countries_df, weather=weather_df)
    )
    assert collect_sorted_rows(with_weather, "temperature", "humidity") == [
        (4.5, 9999),
        (9999, 9999),
    ]
    with_holidays = build_series_features(
        sales_df, SUNDAY, Surroundings(countries_df, holidays=holidays_df)
    )
    assert collect_sorted_rows(with_holidays, "day_of_month", "is_holiday") == [
        (5, 1),
        (6, 0),
    ]
    assert (
        "is_holiday" not in with_weather.columns
        and "temperature" not in with_holidays.columns
    )


def test_duplicate_weather_rows_are_rejected(setting):
    sales_df, countries_df, weather_df, _ = setting
    with pytest.raises(PySparkException, match="holds a day twice"):
        build_series_features(
            sales_df, SUNDAY, Surroundings(countries_df, weather_df.union(weather_df))
        ).collect()


def test_hourly_grain_is_rejected(setting):
    with pytest.raises(ValueError, match="not by 'H'"):
        build_series_features(setting[0], SUNDAY, grain="H")


def test_forecast_horizon_starts_on_monday_and_requires_sunday_cutoff(setting):
    sales_df = setting[0]
    assert collect_sorted_rows(
        build_future_features(sales_df, SUNDAY, n_days=2), "day_of_month", "week_day"
    ) == [(7, 0), (8, 1)]
    assert collect_sorted_rows(
        build_future_features(sales_df, SUNDAY, grain="W", n_days=8), "day_of_month"
    ) == [(13,), (20,)]
    with pytest.raises(DataQualityError, match="Saturday"):
        build_future_features(sales_df, day("2022-03-05"))

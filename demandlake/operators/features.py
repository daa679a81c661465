"""Feature tables for training and scoring demand models."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.functions.calendar import calendar_features, clock_parts, date_literal
from demandlake.operators.guards import DataQualityError
from demandlake.operators.joins import join_lookup
from demandlake.operators.series import (
    DAILY,
    Grain,
    fill_gaps,
    parse_grain,
    resample_sales,
)
from demandlake.schemas import SERIES_KEYS
from demandlake.scratch import materialize

WEATHER_FEATURES = ("temperature", "humidity")
HOLIDAY_FEATURES = ("is_holiday",)

# Fill value for missing weather readings; far enough from real values for a tree model to split on it.
MISSING_WEATHER_SENTINEL = 9999.0


@dataclass(frozen=True)
class Surroundings:
    """Lookup tables for cabinet countries, weather and holidays. Omitting a table disables its features."""

    countries: DataFrame | None = None
    weather: DataFrame | None = None
    holidays: DataFrame | None = None

    def features(self, grain: Grain) -> list[str]:
        """Return the feature columns for a grain. Weather and holiday features apply only to the daily grain."""
        feature_cols = list(grain.calendar)
        if grain == DAILY and self.weather is not None:
            feature_cols += WEATHER_FEATURES
        if grain == DAILY and self.holidays is not None:
            feature_cols += HOLIDAY_FEATURES
        return feature_cols

    def stored(self) -> "Surroundings":
        """Return a copy with each table materialized for reuse."""
        return Surroundings(
            *[
                None if table is None else materialize(table)
                for table in vars(self).values()
            ]
        )


def add_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Join weather features on ``country`` and ``sale_day``.

    Duplicate weather rows for a country and date fail the job, as they would duplicate that day in a series.
    """
    error_message = F.concat_ws(
        " ", F.lit("the weather holds a day twice:"), "country", "weather_date"
    )
    validated_aggs = [
        F.when(F.count("*") == 1, F.first(name))
        .otherwise(F.raise_error(error_message))
        .alias(name)
        for name in WEATHER_FEATURES
    ]
    daily_weather = weather.groupBy("country", "weather_date").agg(*validated_aggs)
    joined = df.join(
        daily_weather.withColumnRenamed("weather_date", "sale_day"),
        ["country", "sale_day"],
        "left",
    )
    return joined.fillna(MISSING_WEATHER_SENTINEL, WEATHER_FEATURES)


def add_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the ``is_holiday`` flag, joining on ``country``, ``cal_month`` and ``day_of_month``."""
    holiday_flags = holidays.selectExpr(
        "country",
        "int(left(month_day, 2)) AS cal_month",
        "int(right(month_day, 2)) AS day_of_month",
        "1 AS is_holiday",
    )
    joined = df.join(
        holiday_flags.distinct(), ["country", "cal_month", "day_of_month"], "left"
    )
    return joined.fillna(0, HOLIDAY_FEATURES)


def _add_country(df: DataFrame, surroundings: Surroundings, grain: Grain) -> DataFrame:
    if surroundings.features(grain) == list(grain.calendar):
        return df
    return join_lookup(df, materialize(surroundings.countries), ["device_name"], "left")


def _add_features(
    periods: DataFrame, surroundings: Surroundings, grain: Grain
) -> DataFrame:
    features_df = periods.withColumns(calendar_features(grain.period))
    if grain == DAILY and surroundings.weather is not None:
        features_df = add_weather(features_df, surroundings.weather)
    if grain == DAILY and surroundings.holidays is not None:
        features_df = add_holidays(features_df, surroundings.holidays)
    return features_df


def build_series_features(
    sales: DataFrame,
    end_date: date | None,
    surroundings: Surroundings = Surroundings(),
    grain: str = "D",
) -> DataFrame:
    """Build gap-filled series from daily sales, with features, ``units``, ``step_no`` and ``n_steps``."""
    grain_spec = parse_grain(grain)
    filled = fill_gaps(
        _add_country(resample_sales(sales, grain_spec), surroundings, grain_spec),
        end_date,
        grain_spec,
    )
    return _add_features(filled, surroundings, grain_spec).select(
        *SERIES_KEYS,
        grain_spec.period,
        *surroundings.features(grain_spec),
        "units",
        "step_no",
        "n_steps",
    )


def build_hourly_features(hourly_sales: DataFrame) -> DataFrame:
    """Add calendar and time-of-day features to ``aggregate_hourly_sales`` output. Missing hours are not filled."""
    time_features = clock_parts("hour_start")
    features_df = hourly_sales.withColumns(
        {**calendar_features("hour_start"), **time_features}
    )
    return features_df.select(
        *SERIES_KEYS, "hour_start", *DAILY.calendar, *time_features, "units"
    )


def build_future_features(
    sales: DataFrame,
    end_date: date | None,
    surroundings: Surroundings = Surroundings(),
    grain: str = "D",
    n_days: int = 7,
) -> DataFrame:
    """Build feature rows covering the ``n_days`` after ``end_date`` for every series that started by that date."""
    if end_date is not None and end_date.isoweekday() != 7:
        raise DataQualityError(
            f"history must end on a Sunday, not on {end_date:%A %Y-%m-%d}"
        )
    grain_spec = parse_grain(grain)
    existing_series = (
        sales.where(F.col("sale_day") <= date_literal(end_date))
        .select(*SERIES_KEYS)
        .distinct()
    )
    future_dates = [
        F.date_add(date_literal(end_date), n)
        for n in range(grain_spec.days, n_days + grain_spec.days, grain_spec.days)
    ]
    periods = _add_country(existing_series, surroundings, grain_spec).withColumn(
        grain_spec.period, F.explode(F.array(future_dates))
    )
    features_df = _add_features(periods, surroundings, grain_spec)
    return features_df.select(
        *SERIES_KEYS, grain_spec.period, *surroundings.features(grain_spec)
    )

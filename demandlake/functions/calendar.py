"""Date and wall-clock timestamp expressions, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24

# The periods of the cyclical features: months, days and hours in a year.
MONTH_PERIOD = 12
DAY_PERIOD = 365
HOUR_PERIOD = 8760


def date_literal(day: date | None) -> Column:
    return F.lit(day and day.isoformat()).cast("date")


def hour_start(ts_col: str) -> Column:
    return F.expr(
        f"cast(to_date({ts_col}) AS timestamp_ntz) + make_dt_interval(0, hour({ts_col}))"
    )


def week_start(day: str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def week_end(day: str) -> Column:
    """Return the Sunday on or after ``day``, which is used as the week label."""
    return F.date_add(week_start(day), 6)


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of full 24-hour periods between two wall-clock timestamps."""
    return F.extract(F.lit("DAY"), end - start)


def monday_week_number(ts_col: str) -> Column:
    """Return the two-digit week of the year: the first Monday starts week '01' and earlier days are '00'."""
    return F.expr(
        f"lpad(string((dayofyear({ts_col}) + 6 - weekday({ts_col})) div 7), 2, '0')"
    )


def cyclical_features(name: str, value: Column, period: int) -> dict[str, Column]:
    """Return the cyclical encoding of ``value`` as ``<name>_sin`` and ``<name>_cos``, rounded to 9 decimals."""
    angle = F.pi() * 2 * value / period
    # rint stays in floating point, whereas round would build a decimal for every row. Adding 0.0 normalizes -0.0.
    return {
        f"{name}_sin": F.rint(F.sin(angle) * 1e9) / 1e9 + 0.0,
        f"{name}_cos": F.rint(F.cos(angle) * 1e9) / 1e9 + 0.0,
    }


def year_and_week(day: str) -> dict[str, Column]:
    """Return the calendar year and the ISO week number, so 2022-01-01 gives 2022 and 52."""
    return {"cal_year": F.year(day), "iso_week": F.weekofyear(day)}


def calendar_features(day: str) -> dict[str, Column]:
    """Return all calendar features of a date, keyed by column name. Weekdays start at Monday = 0."""
    return {
        **year_and_week(day),
        "cal_month": F.month(day),
        "day_of_month": F.dayofmonth(day),
        "week_day": F.weekday(day),
        "is_weekend": (F.weekday(day) >= 5).cast("int"),
        **cyclical_features("month", F.month(day), MONTH_PERIOD),
        **cyclical_features("day", F.dayofmonth(day), DAY_PERIOD),
    }


def clock_parts(ts_col: str) -> dict[str, Column]:
    """Return the hour-of-day features that the hourly grain adds to the daily calendar features."""
    return {
        "sale_hour": F.hour(ts_col),
        **cyclical_features("hour", F.hour(ts_col), HOUR_PERIOD),
    }

"""Normalize a holiday calendar to recurring month-day values per country."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.functions.nulls import all_not_null

log = logging.getLogger(__name__)

# Date formats found in holiday calendars: yyyy-MM-dd with an optional time, and MM/dd/yyyy.
YEAR_FIRST_PATTERN = r"\A\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
MONTH_FIRST_PATTERN = r"\A(\d{2})/(\d{2})/(\d{4})\z"


def _parse_month_day(raw_date: Column) -> Column:
    iso_date = F.regexp_replace(raw_date, MONTH_FIRST_PATTERN, "$3-$1-$2")
    is_valid = (
        iso_date.rlike(YEAR_FIRST_PATTERN)
        & iso_date.try_cast("timestamp_ntz").isNotNull()
    )
    return F.when(is_valid, iso_date.substr(6, 5))


def holiday_days(holidays: DataFrame) -> DataFrame:
    """Return distinct ``country`` and ``month_day`` (MM-dd) pairs.

    Each listed date of a movable holiday counts as a holiday in every year.
    """
    return (
        holidays.select(
            "country", _parse_month_day(F.col("holiday_date")).alias("month_day")
        )
        .where(all_not_null("country", "month_day"))
        .distinct()
    )


def report_invalid_dates(holidays: DataFrame) -> int:
    """Log and return the number of holidays with a missing, invalid or malformed date."""
    n_invalid = holidays.where(_parse_month_day(F.col("holiday_date")).isNull()).count()
    log.log(
        logging.WARNING if n_invalid else logging.INFO,
        "%d holiday dates are unreadable",
        n_invalid,
    )
    return n_invalid

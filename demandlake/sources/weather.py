"""Aggregate city weather readings to one row per country and day."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.functions.nulls import all_not_null

log = logging.getLogger(__name__)

# A local timestamp followed by Z or a UTC offset.
TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def _parse_utc_date(raw_timestamp: Column) -> Column:
    local_time = raw_timestamp.substr(1, 19).try_cast("timestamp_ntz")
    offset = F.coalesce(
        raw_timestamp.substr(20, 6).try_cast("interval hour to minute"),
        F.make_dt_interval(),
    )
    return F.when(
        raw_timestamp.rlike(TIMESTAMP_PATTERN), F.to_date(local_time - offset)
    )


def daily_weather(readings: DataFrame) -> DataFrame:
    """Average temperature and humidity by UTC date and country, dropping readings with no valid date or no country."""
    return (
        readings.withColumn("weather_date", _parse_utc_date(F.col("observed_at")))
        .where(all_not_null("weather_date", "country"))
        .groupBy("weather_date", "country")
        .agg(
            *[
                F.round(F.avg(name), 6).alias(name)
                for name in ("temperature", "humidity")
            ]
        )
    )


def report_invalid_timestamps(readings: DataFrame) -> int:
    """Log and return the number of readings with a missing, invalid or malformed timestamp."""
    n_invalid = readings.where(_parse_utc_date(F.col("observed_at")).isNull()).count()
    log.log(
        logging.WARNING if n_invalid else logging.INFO,
        "%d weather times are unreadable",
        n_invalid,
    )
    return n_invalid

"""Load the cleaned inputs shared by several jobs."""

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandlake.operators.cabinets import get_cabinet_countries
from demandlake.operators.features import Surroundings
from demandlake.operators.prepare import (
    START_DATE,
    prepare_transactions,
    filter_transactions,
)
from demandlake.sources.holidays import holiday_days
from demandlake.sources.tables import (
    TableSource,
    read_optional_table,
    read_transactions,
    with_tables,
)
from demandlake.sources.weather import daily_weather

log = logging.getLogger(__name__)


def load_prepared_transactions(
    spark: SparkSession,
    data: TableSource,
    start_date: date = START_DATE,
    organizations: Sequence[str] | None = None,
) -> DataFrame:
    """Load the cleaned transactions. Device name rules are optional; preloaded ``prepared_lines`` are assumed clean."""
    if (lines := with_tables(data).loaded.get("prepared_lines")) is not None:
        return filter_transactions(lines, start_date, organizations)
    rules = read_optional_table(spark, data, "device_name_rules")
    return prepare_transactions(
        read_transactions(spark, data), rules, start_date, organizations
    )


def read_external_features(
    transactions: DataFrame,
    data: TableSource,
    use_weather: bool = True,
    use_holidays: bool = True,
) -> Surroundings:
    """Read weather and holiday features for the cabinets in ``transactions``, skipping any whose table is missing."""

    def read_feature_table(
        name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame | None:
        if (
            table := read_optional_table(transactions.sparkSession, data, name)
        ) is None:
            log.warning("there is no table %s; forecasting without it", name)
            return None
        return transform(table)

    return Surroundings(
        get_cabinet_countries(transactions),
        read_feature_table("weather_readings", daily_weather) if use_weather else None,
        read_feature_table("holiday_calendar", holiday_days) if use_holidays else None,
    )

"""Demand history for forecasting: the series that pass the sparsity screen, with their features."""

from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.operators import series
from demandlake.operators.features import (
    Surroundings,
    build_future_features,
    build_series_features,
)
from demandlake.operators.joins import join_lookup
from demandlake.operators.series import ScreeningCriteria
from demandlake.schemas import SERIES_KEYS
from demandlake.scratch import materialize
from demandlake.session import run_in_parallel
from demandlake.sources.bucketed import compute_bucket_count, materialize_bucketed

# Cap on the series length used to size tasks, so that a single outlier date can't inflate the task count.
LONG_SERIES_DAYS = 3650


@dataclass(frozen=True)
class History:
    """Demand history through ``end``.

    ``periods`` is materialized with one row per series and period; ``sales`` contains only days with a sale.
    """

    periods: DataFrame
    sales: DataFrame
    end: date | None
    surroundings: Surroundings
    grain_code: str
    train_share: float

    @property
    def grain(self) -> series.Grain:
        return series.parse_grain(self.grain_code)

    @property
    def features(self) -> list[str]:
        return self.surroundings.features(self.grain)

    @property
    def is_train(self) -> Column:
        return series.is_train(self.train_share)

    @property
    def train(self) -> DataFrame:
        return self.periods.where(self.is_train)

    def where(self, condition: Column) -> "History":
        return replace(self, periods=self.periods.where(condition))

    def future(self, n_days: int) -> DataFrame:
        """Build feature rows for the periods covering the next ``n_days``."""
        return build_future_features(
            self.sales, self.end, self.surroundings, self.grain_code, n_days
        )


class ScreenedSeries(NamedTuple):
    """Materialized daily sales, materialized keys of the passing series, and the history end date (a Sunday)."""

    sales: DataFrame
    passing: DataFrame
    end: date | None


def screen_series(
    transactions: DataFrame,
    screen: ScreeningCriteria = ScreeningCriteria(),
    cabinets: DataFrame | None = None,
    as_of: date | None = None,
) -> ScreenedSeries:
    """Apply the sparsity screen to all series, or only to those in a materialized ``cabinets`` table.

    The history end date is derived from all transactions, regardless of the cabinet filter.
    """
    lines = (
        transactions
        if cabinets is None
        else join_lookup(transactions, cabinets, ["device_name"], "semi")
    )
    end_date, sales = run_in_parallel(
        transactions.sparkSession,
        [
            lambda: series.get_history_end(transactions, as_of),
            lambda: materialize(series.aggregate_daily_sales_with_times(lines)),
        ],
    )
    passing_keys = (
        series.apply_sparsity_screen(sales, end_date, screen)
        .where("passes")
        .select(*SERIES_KEYS)
    )
    return ScreenedSeries(sales, materialize(passing_keys), end_date)


def build_screened_history(
    transactions: DataFrame,
    surroundings: Surroundings = Surroundings(),
    grain: str = "D",
    screen: ScreeningCriteria = ScreeningCriteria(),
    cabinets: DataFrame | None = None,
    as_of: date | None = None,
) -> History:
    """Build the history of the series that pass the screen. Most fail, so screening runs before gap filling.

    The periods are bucketed by series key, because every model repeatedly joins, groups and windows on it.
    """
    series.parse_grain(grain)
    (sales, passing_keys, end_date), surroundings = run_in_parallel(
        transactions.sparkSession,
        [
            lambda: screen_series(transactions, screen, cabinets, as_of),
            surroundings.stored,
        ],
    )
    n_days = (
        sales.agg(F.datediff(F.max("sale_day"), F.min("sale_day")) + 1).first()[0] or 0
    )
    n_buckets = compute_bucket_count(
        transactions.sparkSession, passing_keys.count() * min(n_days, LONG_SERIES_DAYS)
    )
    sales = sales.join(passing_keys, SERIES_KEYS, "semi")
    periods = build_series_features(
        sales.repartition(n_buckets, *SERIES_KEYS), end_date, surroundings, grain
    )
    periods = materialize_bucketed(periods, SERIES_KEYS, n_buckets)
    return History(periods, sales, end_date, surroundings, grain, screen.train_share)

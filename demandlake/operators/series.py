"""Demand time series: one per cabinet and barcode.

Order lines are pre-aggregated by day before any grouping by series. This limits skew: each group
holds at most one row per calendar day, regardless of sales volume.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.functions.calendar import (
    date_literal,
    elapsed_days,
    hour_start,
    week_end,
)
from demandlake.functions.exact import (
    as_fraction,
    floor_share,
    share_at_most,
    total_units,
    integer_divide,
)
from demandlake.functions.nulls import all_not_null
from demandlake.operators.guards import require_same_total
from demandlake.schemas import SERIES_KEYS
from demandlake.scratch import materialize

TRAIN_SHARE = 0.85
MIN_ACTIVE_DAYS = 30

# Maximum share of training days with the same value, and the extra margin allowed for test days.
SPARSITY_LEVEL = 0.75
TEST_SPARSITY_MARGIN = 0.03


@dataclass(frozen=True)
class Grain:
    """The time granularity of a series: its date column, period length in days, and calendar features."""

    period: str
    days: int
    calendar: tuple[str, ...]


DAILY = Grain(
    "sale_day",
    1,
    (
        "cal_year",
        "cal_month",
        "iso_week",
        "day_of_month",
        "week_day",
        "is_weekend",
        "month_sin",
        "month_cos",
        "day_sin",
        "day_cos",
    ),
)
WEEKLY = Grain(
    "week_end",
    7,
    ("cal_year", "cal_month", "day_of_month", "iso_week", "month_sin", "month_cos"),
)
GRAINS = {"D": DAILY, "W": WEEKLY}


def parse_grain(code: str) -> Grain:
    """Parse 'D' or 'W'. Hourly series are almost all zeros, so 'H' is rejected along with unknown codes."""
    if code.upper() not in GRAINS:
        raise ValueError(
            f"series are modelled by day ('D') or by week ('W'), not by {code!r}"
        )
    return GRAINS[code.upper()]


def filter_dated_sales(transactions: DataFrame) -> DataFrame:
    """Keep order lines with non-null series keys and ``sold_at``."""
    return transactions.where(all_not_null(*SERIES_KEYS, "sold_at"))


def aggregate_hourly_sales(transactions: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``units`` and any extra measures per series and hour. Hours without order lines are omitted."""
    by_hour = filter_dated_sales(transactions).groupBy(
        *SERIES_KEYS, hour_start("sold_at").alias("hour_start")
    )
    return by_hour.agg(total_units().alias("units"), *measures)


def aggregate_daily_sales(transactions: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``units`` and any extra measures per series and day. Days without order lines are omitted."""
    by_day = filter_dated_sales(transactions).groupBy(
        *SERIES_KEYS, F.to_date("sold_at").alias("sale_day")
    )
    return by_day.agg(total_units().alias("units"), *measures)


def aggregate_daily_sales_with_times(transactions: DataFrame) -> DataFrame:
    """Aggregate daily sales with each day's first and last timestamps, as required by ``apply_sparsity_screen``."""
    return aggregate_daily_sales(
        transactions,
        F.min("sold_at").alias("first_at"),
        F.max("sold_at").alias("last_at"),
    )


def resample_sales(sales: DataFrame, grain: Grain) -> DataFrame:
    """Resample daily sales to ``grain``: keep daily values, or sum them into Monday-to-Sunday weeks."""
    if grain == DAILY:
        return sales.select(*SERIES_KEYS, "sale_day", "units")
    return sales.groupBy(*SERIES_KEYS, week_end("sale_day").alias("week_end")).agg(
        F.sum("units").alias("units")
    )


def get_history_end(transactions: DataFrame, as_of: date | None = None) -> date | None:
    """Return the last Sunday on or before ``as_of`` (default: the latest sale date), or None if neither exists."""
    cutoff = as_of or transactions.agg(F.to_date(F.max("sold_at"))).first()[0]
    return cutoff and cutoff - timedelta(days=cutoff.isoweekday() % 7)


def _add_series_start(sales: DataFrame, end: date | None, grain: Grain) -> DataFrame:
    history = sales.where(F.col(grain.period) <= date_literal(end))
    series_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(grain.period)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return history.withColumn("start", F.first(grain.period).over(series_window))


def _step_columns(end: date | None, grain: Grain) -> dict[str, Column]:
    """Return columns for a period's one-based index in its series and the series length."""

    def count_steps_to(day: Column) -> Column:
        return (integer_divide(F.datediff(day, "start"), grain.days) + 1).cast("int")

    return {
        "step_no": count_steps_to(F.col(grain.period)),
        "n_steps": count_steps_to(date_literal(end)),
    }


def fill_gaps(sales: DataFrame, end: date | None, grain: Grain = DAILY) -> DataFrame:
    """Fill missing periods with 0 units, from each series' first sale through ``end``.

    Adds ``step_no`` and ``n_steps``. Each row is exploded up to the next sale, so the far more numerous empty
    periods are generated within the partition and never shuffled. A duplicate period fails the job.
    """
    period = grain.period
    next_sale = F.lead(period).over(Window.partitionBy(*SERIES_KEYS).orderBy(period))
    gap = F.datediff(F.coalesce(next_sale, F.date_add(date_literal(end), 1)), period)
    error_message = F.concat_ws(
        " ", F.lit("a series holds a period twice:"), *SERIES_KEYS, period
    )
    last_offset = F.when(F.col("gap") > 0, F.col("gap") - 1).otherwise(
        F.raise_error(error_message)
    )
    return (
        _add_series_start(sales, end, grain)
        .withColumn("gap", gap)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), last_offset, F.lit(grain.days)))
        )
        .withColumns(
            {
                period: F.date_add(period, "offset"),
                "units": F.expr("if(offset = 0, units, 0)"),
            }
        )
        .withColumns(_step_columns(end, grain))
        .drop("start", "gap", "offset")
    )


def build_daily_demand(transactions: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build gap-filled daily series ending on the same Sunday, and validate that total units are preserved."""
    end = get_history_end(transactions, as_of)
    sales = materialize(
        aggregate_daily_sales(transactions).where(
            F.col("sale_day") <= date_literal(end)
        )
    )
    return require_same_total(sales, fill_gaps(sales, end), "units")


def is_train(train_share: float = TRAIN_SHARE) -> Column:
    """Flag the earliest ``train_share`` of a gap-filled series' periods, rounded down."""
    return F.col("step_no") <= floor_share(F.col("n_steps"), train_share)


def split_name(train_share: float = TRAIN_SHARE) -> Column:
    return F.when(is_train(train_share), "train").otherwise("test")


@dataclass(frozen=True)
class ScreeningCriteria:
    """Criteria a series must meet to be forecast.

    Its sales must span at least ``min_days``, and its most frequent daily value (or 0, with ``zeros_only``)
    may account for at most ``level`` of its training days and a slightly larger share of its test days.
    """

    min_days: int = MIN_ACTIVE_DAYS
    train_share: float = TRAIN_SHARE
    level: float = SPARSITY_LEVEL
    zeros_only: bool = False


def apply_sparsity_screen(
    sales: DataFrame,
    end: date | None,
    criteria: ScreeningCriteria = ScreeningCriteria(),
) -> DataFrame:
    """Flag whether each series spanning at least ``criteria.min_days`` ``passes`` the sparsity thresholds.

    Expects the output of ``aggregate_daily_sales_with_times``. Days without sales are counted without generating rows.
    """
    train_share = criteria.train_share
    train_threshold = criteria.level
    series_window = Window.partitionBy(*SERIES_KEYS)
    span_days = elapsed_days(
        F.min("first_at").over(series_window), F.max("last_at").over(series_window)
    )
    eligible_sales = sales.withColumn("span", span_days).where(
        F.col("span") >= criteria.min_days
    )
    days_per_value = (
        _add_series_start(eligible_sales, end, DAILY)
        .withColumns(_step_columns(end, DAILY))
        .groupBy(
            *SERIES_KEYS, "n_steps", is_train(train_share).alias("is_train"), "units"
        )
        .count()
    )
    n_train = floor_share(F.col("n_steps"), train_share)
    n_test = F.col("n_steps") - n_train

    def count_modal_days(in_split: Column, n_days: Column) -> Column:
        nonzero_days = F.when(
            in_split & (F.col("units") != 0), F.col("count")
        ).otherwise(0)
        zero_days = n_days - F.sum(nonzero_days)
        return (
            zero_days
            if criteria.zeros_only
            else F.greatest(zero_days, F.max(nonzero_days))
        )

    n_train_modal = F.col("train_modal_days")
    n_test_modal = F.col("test_modal_days")
    test_threshold = as_fraction(train_threshold) + as_fraction(TEST_SPARSITY_MARGIN)
    return (
        days_per_value.where((n_train > 0) & (n_test > 0))
        .groupBy(*SERIES_KEYS, "n_steps")
        .agg(
            count_modal_days(F.col("is_train"), n_train).alias("train_modal_days"),
            count_modal_days(~F.col("is_train"), n_test).alias("test_modal_days"),
        )
        .select(
            *SERIES_KEYS,
            F.col("n_steps").alias("n_days"),
            (n_train_modal / n_train).alias("train_modal_share"),
            (n_test_modal / n_test).alias("test_modal_share"),
            (
                share_at_most(n_train_modal, n_train, train_threshold)
                & share_at_most(n_test_modal, n_test, test_threshold)
            ).alias("passes"),
        )
    )


def fold_sizes(fold: Column, n_folds: int) -> dict[str, Column]:
    """Return the train and test lengths of the one-based expanding-window ``fold``.

    All test periods have the same length, and the last one ends with the series.
    """
    test_days = integer_divide(F.col("n_steps"), n_folds + 1).cast("int")
    return {
        "train_days": F.col("n_steps") - (n_folds + 1 - fold) * test_days,
        "test_days": test_days,
    }


def build_expanding_folds(
    sales: DataFrame, end: date | None, n_folds: int = 3
) -> DataFrame:
    """Compute split sizes, test dates and unit totals per series and fold from ``aggregate_daily_sales`` output."""
    return (
        _add_series_start(sales, end, DAILY)
        .withColumns(_step_columns(end, DAILY))
        .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_folds))))
        .withColumns(fold_sizes(F.col("fold"), n_folds))
        .where("test_days > 0 AND step_no <= train_days + test_days")
        .groupBy(*SERIES_KEYS, "fold", "train_days", "test_days")
        .agg(
            F.expr("date_add(min(start), train_days)").alias("test_start"),
            F.expr("date_add(min(start), train_days + test_days - 1)").alias(
                "test_end"
            ),
            F.expr("sum(if(step_no <= train_days, units, 0))").alias("train_units"),
            F.expr("sum(if(step_no > train_days, units, 0))").alias("test_units"),
        )
    )

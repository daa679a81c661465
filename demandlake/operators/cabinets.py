"""Select cabinets and products for modelling and derive their metadata.

Each step takes a ``summarize_sales`` result grouped by at least the keys it needs. A job that runs several steps
builds one summary with all their keys, so the order lines are scanned only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.functions.calendar import elapsed_days
from demandlake.functions.exact import (
    WIDE_INTEGER_TYPE,
    cents_to_euros,
    floor_share,
    total_cents,
)
from demandlake.functions.nulls import all_not_null
from demandlake.operators.ranking import number_rows
from demandlake.schemas import SERIES_KEYS
from demandlake.scratch import materialize

TOP_CABINET_SHARE = 0.20
LONG_LIVED_DAYS = 180
MIN_LONG_LIVED_PRODUCTS = 3

DIRECTORY_KEYS = [*SERIES_KEYS, "product_name", "organization_id"]


def _line_sort_key() -> Column:
    """Return a numeric sort key that orders lines by ``sold_at`` (nulls first), then by ``line_id``.

    Spark uses a hash aggregate for the minimum of a number, whereas a struct would require sorting every line.
    """
    seconds = "cast(sold_at - TIMESTAMP_NTZ '0001-01-01' AS decimal(18,6))"
    return F.expr(
        f"cast(nvl({seconds} * 1000000, -1) AS decimal(18,0)) * {2**64} + line_id"
    )


def summarize_sales(transactions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate revenue and the first and last sale time and line by ``keys``, including null keys."""
    grouped = transactions.withColumn("line", _line_sort_key()).groupBy(*keys)
    return grouped.agg(
        total_cents().alias("cents"),
        F.min("sold_at").alias("first_sold_at"),
        F.max("sold_at").alias("last_sold_at"),
        F.min("line").alias("first_line"),
        F.max("line").alias("last_line"),
    )


def _aggregate_cabinet_revenue(
    summary: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    return (
        summary.where(all_not_null("device_name"))
        .groupBy(*within, "device_name")
        .agg(F.sum("cents").alias("cents"))
    )


def rank_cabinets(
    summary: DataFrame, share: float, within: Sequence[str] = ()
) -> DataFrame:
    """Return each cabinet's ``revenue`` and ``revenue_rank``; ``is_top`` flags the top ``share``, rounded down."""
    ranked = number_rows(
        _aggregate_cabinet_revenue(summary, within),
        [F.desc("cents"), "device_name"],
        within,
    )
    return ranked.select(
        *within,
        "device_name",
        cents_to_euros("cents").alias("revenue"),
        (F.col("position") + 1).cast("int").alias("revenue_rank"),
        (F.col("position") < floor_share(F.col("n_rows"), share)).alias("is_top"),
    )


def top_cabinets(summary: DataFrame, share: float = TOP_CABINET_SHARE) -> DataFrame:
    """Return the top ``share`` of cabinets by revenue, breaking ties by name."""
    return rank_cabinets(summary, share).where("is_top").drop("is_top")


def long_lived_products(
    summary: DataFrame, min_days: int = LONG_LIVED_DAYS
) -> DataFrame:
    """Return cabinet and barcode pairs with at least ``min_days`` whole days between their first and last sale."""
    return (
        summary.where(all_not_null(*SERIES_KEYS))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("first_sold_at").alias("first_sold_at"),
            F.max("last_sold_at").alias("last_sold_at"),
        )
        .withColumn(
            "active_days", elapsed_days(F.col("first_sold_at"), F.col("last_sold_at"))
        )
        .where(F.col("active_days") >= min_days)
    )


def select_forecastable_cabinets(
    summary: DataFrame,
    share: float = TOP_CABINET_SHARE,
    min_days: int = LONG_LIVED_DAYS,
    min_products: int = MIN_LONG_LIVED_PRODUCTS,
) -> DataFrame:
    """Return top cabinets with at least ``min_products`` long-lived products. Excluded cabinets are not replaced."""
    summary = materialize(summary.drop("first_line", "last_line"))
    eligible_cabinets = (
        long_lived_products(summary, min_days)
        .groupBy("device_name")
        .agg(F.count("*").alias("long_lived_products"))
        .where(F.col("long_lived_products") >= min_products)
    )
    return top_cabinets(summary, share).join(eligible_cabinets, "device_name")


def select_cabinets_above_mean(summary: DataFrame) -> DataFrame:
    """Return cabinets whose revenue is at or above the mean of all cabinets in the summary."""
    revenue = materialize(_aggregate_cabinet_revenue(summary))
    fleet_totals = revenue.agg(
        F.struct(F.sum("cents").alias("cents"), F.count("*").alias("size"))
    ).scalar()
    return (
        revenue.withColumn("fleet", fleet_totals)
        .where(
            F.col("cents").cast(WIDE_INTEGER_TYPE) * F.col("fleet.size")
            >= F.col("fleet.cents")
        )
        .select(
            "device_name",
            cents_to_euros("cents").alias("revenue"),
            (cents_to_euros("fleet.cents") / F.col("fleet.size")).alias("mean_revenue"),
        )
    )


def get_cabinet_countries(sales: DataFrame) -> DataFrame:
    """Return one ``country`` per cabinet from a summary or order lines, taking the first alphabetically."""
    pairs = (
        sales.where(all_not_null("device_name", "new_location"))
        .select("device_name", "new_location")
        .distinct()
    )
    return pairs.groupBy("device_name").agg(F.min("new_location").alias("country"))


def build_series_directory(summary: DataFrame) -> DataFrame:
    """Return the earliest product name for each cabinet and barcode, with the cabinet's latest operator."""
    latest_operator = F.max_by(
        "organization_id", F.when(all_not_null("organization_id"), F.col("last_line"))
    )
    earliest_name = F.min_by(
        "product_name", F.when(all_not_null("product_name"), F.col("first_line"))
    )
    return (
        summary.where(all_not_null("device_name"))
        .withColumn(
            "organization_id", latest_operator.over(Window.partitionBy("device_name"))
        )
        .where(all_not_null("barcode"))
        .groupBy(*SERIES_KEYS, "organization_id")
        .agg(earliest_name.alias("product_name"))
        .select(*DIRECTORY_KEYS)
    )

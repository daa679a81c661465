"""Cleaning steps applied to raw transactions before any job uses them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlake.functions.calendar import monday_week_number
from demandlake.functions.nulls import all_not_null
from demandlake.operators.name_history import build_name_history, join_history_period
from demandlake.scratch import materialize

START_DATE = date(2021, 6, 1)

DEVICE_DAY_KEYS = ["device_id", "sale_date"]


def correct_device_names(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Overwrite ``device_name`` from the latest rule that covers the row's device and business day, if any."""
    return (
        join_history_period(transactions, build_name_history(rules), salt_by="line_id")
        .withColumn("device_name", F.coalesce("period.device_name", "device_name"))
        .select(*transactions.columns)
    )


def filter_transactions(
    transactions: DataFrame, start_date: date, organizations: Sequence[str] | None
) -> DataFrame:
    """Keep rows on or after ``start_date``, optionally restricted to ``organizations``, and add ``week_w``."""
    filtered = transactions.where(F.col("sale_date") >= start_date)
    if organizations is not None:
        filtered = filtered.where(F.col("organization_id").isin(list(organizations)))
    return filtered.withColumn("week_w", monday_week_number("sold_at"))


def prepare_transactions(
    transactions: DataFrame,
    rules: DataFrame | None,
    start_date: date = START_DATE,
    organizations: Sequence[str] | None = None,
) -> DataFrame:
    """Filter transactions, correct cabinet names using ``rules`` (if given), and append the country to each name.

    The suffix is needed because cabinets in different countries may share a name.
    """
    filtered = filter_transactions(transactions, start_date, organizations)
    corrected = filtered if rules is None else correct_device_names(filtered, rules)
    return corrected.withColumn(
        "device_name", F.concat("device_name", F.lit("-"), "new_location")
    )


def _count_matched_rows(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Count each rule's matches: its device's running total at ``until_date`` minus the total before ``from_date``."""
    boundaries = rules.where("from_date <= until_date").selectExpr(
        "rule_no",
        "device_id",
        "stack(2, unix_date(from_date) - 1, -1, unix_date(until_date), 1) AS (day, sign)",
    )
    running_totals = (
        sales.select("device_id", F.unix_date("sale_date").alias("day"), "n_rows")
        .union(boundaries.select("device_id", "day", F.lit(0)))
        .groupBy("device_id", "day")
        .agg(
            F.sum(F.sum("n_rows"))
            .over(Window.partitionBy("device_id").orderBy("day"))
            .alias("so_far")
        )
    )
    return (
        boundaries.join(running_totals, ["device_id", "day"])
        .groupBy("rule_no")
        .agg(F.expr("sum(sign * so_far) AS matched_rows"))
    )


def audit_name_rules(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Count, per rule, the rows it matches, the rows where it takes precedence, and the rows it actually renames."""
    sales = materialize(
        transactions.where(all_not_null(*DEVICE_DAY_KEYS))
        .groupBy(*DEVICE_DAY_KEYS, "device_name")
        .agg(F.count("*").alias("n_rows"))
    )
    applied_counts = (
        join_history_period(sales, build_name_history(rules))
        .groupBy("period.rule_no")
        .agg(
            F.sum("n_rows").alias("won_rows"),
            F.expr(
                "sum(if(device_name <=> period.device_name, 0, n_rows)) AS changed_rows"
            ),
        )
    )
    matched_counts = rules.select("rule_no", "device_id").join(
        _count_matched_rows(sales, rules), "rule_no", "left"
    )
    return matched_counts.join(applied_counts, "rule_no", "left").fillna(0)

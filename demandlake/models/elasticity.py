"""Price elasticity of daily demand: a Poisson regression per category, with a fixed effect for each series.

Expected daily units are ``level * price ** elasticity``. Given an elasticity, each series' optimal level follows from
its total units, so the levels are profiled out, leaving one parameter per category to solve by Newton's method. Each
iteration reads one row per series, holding the number of days each price was in effect and the units sold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.functions.exact import cents
from demandlake.functions.nulls import all_not_null
from demandlake.operators.joins import join_lookup
from demandlake.operators.series import filter_dated_sales
from demandlake.schemas import SERIES_KEYS
from demandlake.scratch import materialize

TOLERANCE = 1e-9
MAX_ITERATIONS = 200


def compute_price_exposure(transactions_df: DataFrame) -> DataFrame:
    """Return the most frequent ``category``, ``n_days``, ``units`` and ``prices`` per series with multiple daily prices.

    A day's price is that of the latest sale on or before that day, and a series spans its first through last sale.
    Each ``prices`` entry holds its ``days`` in effect and ``x``, the log price minus the unit-weighted mean log price.
    """
    sales_df = (
        filter_dated_sales(transactions_df)
        .where(
            all_not_null("category") & (F.col("total_count") > 0) & (F.col("price") > 0)
        )
        .withColumn("cents", cents("price"))
        .where("cents > 0")
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    days_in_effect = F.coalesce(
        F.datediff(
            F.lead("sale_day").over(series_window.orderBy("sale_day")), "sale_day"
        ),
        F.lit(1),
    )
    lines_in_category = F.sum("n_lines").over(
        Window.partitionBy(*SERIES_KEYS, "category")
    )
    mean_log_price = F.sum(F.col("units") * F.ln("cents")).over(series_window) / F.sum(
        "units"
    ).over(series_window)
    return (
        sales_df.groupBy(
            *SERIES_KEYS, F.to_date("sold_at").alias("sale_day"), "category"
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("total_count").alias("units"),
            F.max(F.struct("sold_at", "line_id", "cents")).alias("latest"),
        )
        .repartition(*SERIES_KEYS)
        .withColumn("votes", lines_in_category)
        .withColumn(
            "category",
            F.first("category").over(
                series_window.orderBy(F.desc("votes"), "category")
            ),
        )
        .groupBy(*SERIES_KEYS, "category", "sale_day")
        .agg(F.sum("units").alias("units"), F.max("latest")["cents"].alias("cents"))
        .withColumn("days", days_in_effect)
        .groupBy(*SERIES_KEYS, "category", "cents")
        .agg(F.sum("days").alias("days"), F.sum("units").alias("units"))
        .withColumn("x", F.ln("cents") - mean_log_price)
        .groupBy(*SERIES_KEYS, "category")
        .agg(
            F.sum("days").alias("n_days"),
            F.sum("units").alias("units"),
            F.sort_array(F.collect_list(F.struct("x", "days"))).alias("prices"),
        )
        .where(F.size("prices") > 1)
    )


def _weighted_moment(power: int) -> Column:
    """Return a series' mean of ``x ** power``, weighted by expected units at the current ``elasticity``."""
    max_exponent = (
        "greatest(elasticity * prices[0].x, elasticity * element_at(prices, -1).x)"
    )

    def weighted_sum_sql(term: str) -> str:
        return f"aggregate(prices, 0D, (total, p) -> total + {term} * p.days * exp(elasticity * p.x - {max_exponent}))"

    return F.expr(f"{weighted_sum_sql(f'pow(p.x, {power})')} / {weighted_sum_sql('1')}")


def _add_gradient_and_information(
    exposure_df: DataFrame, estimates_df: DataFrame
) -> DataFrame:
    """Add each category's log-likelihood gradient (``slope``) and Fisher ``information`` at its current estimate."""
    moments = {"mean": _weighted_moment(1), "square": _weighted_moment(2)}
    return (
        join_lookup(
            exposure_df.selectExpr("category", "prices", "units AS sold"),
            estimates_df,
            ["category"],
        )
        .withColumns(moments)
        .groupBy(*estimates_df.columns)
        .agg(
            F.expr("-sum(sold * mean) AS slope"),
            F.expr("sum(sold * (square - mean * mean)) AS information"),
        )
    )


def _take_newton_step(gradients_df: DataFrame) -> DataFrame:
    """Take a Newton step capped at ``max(abs(elasticity), 2)``, falling back to bisection if it leaves the bracket."""
    step = "nvl(try_divide(slope, information), sign(slope))"
    return (
        gradients_df.withColumn("low", F.expr("if(slope >= 0, elasticity, low)"))
        .withColumn("high", F.expr("if(slope <= 0, elasticity, high)"))
        .withColumn("reach", F.expr("greatest(abs(elasticity), 2)"))
        .withColumn(
            "elasticity", F.expr(f"elasticity + greatest(-reach, least({step}, reach))")
        )
        .withColumn(
            "elasticity",
            F.expr("if(elasticity BETWEEN low AND high, elasticity, (low + high) / 2)"),
        )
        .drop("slope", "information", "reach")
    )


def estimate_price_elasticities(transactions_df: DataFrame) -> DataFrame:
    """Return ``n_series``, ``n_days``, ``units``, the maximum-likelihood ``elasticity`` and ``std_error`` per category.

    Every price has at least one sale, so the estimate is finite. Raises ``ArithmeticError`` if it doesn't converge.
    """
    exposure_df = materialize(compute_price_exposure(transactions_df))
    totals_df = exposure_df.groupBy("category").agg(
        F.count("*").alias("n_series"),
        F.sum("n_days").alias("n_days"),
        F.sum("units").alias("units"),
    )
    initial_values = {
        "elasticity": F.lit(0.0),
        "low": F.lit(float("-inf")),
        "high": F.lit(float("inf")),
    }
    estimates_df = materialize(totals_df.withColumns(initial_values))
    for _ in range(MAX_ITERATIONS):
        gradients_df = materialize(
            _add_gradient_and_information(exposure_df, estimates_df)
        )
        if gradients_df.where(
            f"abs(slope) > {TOLERANCE} * information * greatest(abs(elasticity), 1)"
        ).isEmpty():
            estimate_exprs = [
                "round(elasticity, 6) AS elasticity",
                "round(1 / sqrt(information), 6) AS std_error",
            ]
            return gradients_df.selectExpr(*totals_df.columns, *estimate_exprs)
        estimates_df = _take_newton_step(gradients_df)
    raise ArithmeticError(
        f"the elasticities have not settled in {MAX_ITERATIONS} steps"
    )

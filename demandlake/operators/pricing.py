"""Price arms: the prices at which a cabinet has sold a product, and the demand observed at each."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.functions.exact import WIDE_INTEGER_TYPE, cents, total_units
from demandlake.functions.nulls import all_not_null

PRICED_PRODUCT_KEYS = ["device_name", "product_name"]
ARM_KEYS = [*PRICED_PRODUCT_KEYS, "price"]

PRIOR_METHODS = ("uniform", "mean_based", "informative_priors", "exponential")


def _product_window():
    return Window.partitionBy(*PRICED_PRODUCT_KEYS)


def aggregate_demand_by_price(transactions: DataFrame) -> DataFrame:
    """Sum units per cabinet, product and price, including null prices."""
    return (
        transactions.where(all_not_null(*PRICED_PRODUCT_KEYS))
        .groupBy(*ARM_KEYS)
        .agg(total_units().alias("demand"))
    )


def with_several_prices(arms: DataFrame) -> DataFrame:
    """Add ``n_prices`` and keep arms with a non-null price whose product has at least two prices."""
    with_price_count = arms.withColumn(
        "n_prices", F.count("price").over(_product_window()).cast("int")
    )
    return with_price_count.where("price IS NOT NULL AND n_prices >= 2")


def build_price_arms(transactions: DataFrame) -> DataFrame:
    """Build arms for products with at least two prices and demand above their cabinet's per-product mean."""
    cabinet_window = Window.partitionBy("device_name")
    cabinet_demand = F.col("cabinet_demand")
    n_products = F.col("n_products")
    return (
        aggregate_demand_by_price(transactions)
        .withColumn(
            "product_no", F.dense_rank().over(cabinet_window.orderBy("product_name"))
        )
        .withColumns(
            {
                "cabinet_demand": F.sum("demand").over(cabinet_window),
                "n_products": F.max("product_no").over(cabinet_window),
            }
        )
        .withColumn("product_demand", F.sum("demand").over(_product_window()))
        .transform(with_several_prices)
        .where(
            F.col("product_demand").cast(WIDE_INTEGER_TYPE) * n_products
            > cabinet_demand
        )
        .withColumn("cabinet_mean_demand", cabinet_demand / n_products)
        .select(
            *ARM_KEYS, "demand", "product_demand", "cabinet_mean_demand", "n_prices"
        )
    )


def revenue_share() -> Column:
    """Return an arm's share of its product's revenue (price times demand), or null if the total is 0."""
    revenue = cents("price").cast(WIDE_INTEGER_TYPE) * F.col("demand")
    return (
        F.try_divide(
            revenue.cast("double"),
            F.sum(revenue).over(_product_window()).cast("double"),
        )
        + 0.0
    )


def non_negative_demand() -> Column:
    """Clip demand at 0, so an arm with more refunds than sales counts as unsold."""
    return F.greatest("demand", F.lit(0)).cast("double")


def prior(method: str) -> dict[str, Column]:
    """Return the ``alpha`` and ``beta`` parameters of an arm's demand prior for the given method."""
    demand, one = non_negative_demand(), F.lit(1.0)
    if method == "uniform":
        return {"alpha": one, "beta": one}
    if method == "mean_based":
        return {"alpha": F.avg(demand).over(_product_window()), "beta": one}
    if method == "informative_priors":
        return {
            "alpha": one + demand,
            "beta": one + F.sum(demand).over(_product_window()) - demand,
        }
    if method == "exponential":
        geometric_mean = F.exp(F.avg(F.ln(demand)).over(_product_window()))
        return {
            "alpha": F.when(
                F.min(demand).over(_product_window()) > 0, geometric_mean
            ).otherwise(0.0),
            "beta": one,
        }
    raise ValueError(
        f"unknown prior {method!r}; choose from {', '.join(PRIOR_METHODS)}"
    )


def build_priors(arms: DataFrame) -> DataFrame:
    """Build prior parameters, one row per arm and ``prior_method``."""

    def build_prior_struct(method: str) -> Column:
        params = [value.alias(name) for name, value in prior(method).items()]
        return F.struct(F.lit(method).alias("prior_method"), *params)

    priors = arms.withColumn(
        "priors", F.array([build_prior_struct(method) for method in PRIOR_METHODS])
    )
    return priors.select(*ARM_KEYS, "demand", F.inline("priors"))

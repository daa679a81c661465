"""Price optimization queries that compare each product's tested prices."""

from pyspark.sql import DataFrame, SparkSession

from demandlake.operators import bandits, pricing
from demandlake.plans import pricing as pricing_job
from demandlake.scratch import output_path
from demandlake.sources.tables import read_transactions


def price_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per price for high-demand products sold at multiple prices in a cabinet."""
    return pricing.build_price_arms(read_transactions(spark, data_dir))


def price_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four types of demand prior for each tested price."""
    return pricing.build_priors(price_arms(spark, data_dir))


def price_beta_win_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each tested price maximizes its product's demand."""
    return bandits.demand_win_chance(price_arms(spark, data_dir))


def price_gamma_win_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each tested price maximizes its product's revenue."""
    return bandits.revenue_win_chance(price_arms(spark, data_dir))


def best_price_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price most likely to maximize each tested product's revenue, with its win probability."""
    return bandits.select_best_prices(price_gamma_win_chance(spark, data_dir))


def price_thompson_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each tested price is selected in 150 rounds of Thompson sampling."""
    return bandits.thompson_rounds(price_arms(spark, data_dir))


def price_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price's share of its product's revenue since 2022 in the top cabinets."""
    return pricing_job.run(spark, data_dir, output_path(spark, "pricing"))


def price_elasticity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category: the percent change in daily demand for a 1% price increase."""
    return pricing_job.estimate_elasticities(
        spark, data_dir, output_path(spark, "elasticity")
    )

"""Pricing jobs: score each price of the top cabinets' high-demand products, and estimate price elasticities."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.models.elasticity import estimate_price_elasticities
from demandlake.operators import bandits
from demandlake.operators.cabinets import (
    TOP_CABINET_SHARE,
    select_forecastable_cabinets,
    summarize_sales,
)
from demandlake.operators.joins import join_lookup
from demandlake.operators.prepare import START_DATE
from demandlake.operators.pricing import ARM_KEYS, build_price_arms, revenue_share
from demandlake.operators.series import MIN_ACTIVE_DAYS
from demandlake.plans.inputs import load_prepared_transactions
from demandlake.schemas import SERIES_KEYS
from demandlake.scratch import materialize, short_lived_scratch
from demandlake.sources.sinks import publish_all, publish_csv
from demandlake.sources.tables import TableSource

SAMPLERS = {
    "demand_win_chance": bandits.demand_win_chance,
    "revenue_win_chance": bandits.revenue_win_chance,
    "thompson": bandits.thompson_rounds,
}
METHODS = ("revenue_share", *SAMPLERS)


@dataclass(frozen=True)
class PricingSettings:
    """Settings for the pricing job.

    ``prior`` and ``seed`` apply to the sampling methods, each of which has its own default prior. Thompson sampling
    uses ``n_rounds``; the other samplers use ``n_draws``.
    """

    start_date: date = date(2022, 1, 1)
    organizations: Sequence[str] | None = None
    cabinet_share: float = TOP_CABINET_SHARE
    min_days: int = MIN_ACTIVE_DAYS
    product_column: str = "product_name"
    price_column: str = "price"
    method: str = "revenue_share"
    prior: str | None = None
    n_draws: int = bandits.N_DRAWS
    n_rounds: int = bandits.N_ROUNDS
    seed: int = 0

    def __post_init__(self):
        if self.method not in METHODS:
            raise ValueError(
                f"unknown pricing method {self.method!r}; choose from {', '.join(METHODS)}"
            )


def score_price_arms(
    transactions: DataFrame, settings: PricingSettings = PricingSettings()
) -> DataFrame:
    """Score the price arms of the forecastable cabinets using the configured method."""
    summary = summarize_sales(transactions, SERIES_KEYS)
    cabinets = materialize(
        select_forecastable_cabinets(summary, settings.cabinet_share, settings.min_days)
    )
    lines = transactions.select(
        "device_name",
        F.col(settings.product_column).alias("product_name"),
        F.col(settings.price_column).alias("price"),
        "total_count",
    )
    arms = build_price_arms(join_lookup(lines, cabinets, ["device_name"], "semi"))
    if settings.method not in SAMPLERS:
        return arms.select(
            *ARM_KEYS, "demand", revenue_share().alias("optimal_price_prob")
        )
    prior_kwargs = {"prior_method": settings.prior} if settings.prior else {}
    sampling_kwargs = (
        {"n_rounds": settings.n_rounds}
        if settings.method == "thompson"
        else {"n_draws": settings.n_draws}
    )
    return SAMPLERS[settings.method](
        arms, seed=settings.seed, **prior_kwargs, **sampling_kwargs
    )


def run(
    spark: SparkSession,
    data: TableSource,
    output_dir: str,
    settings: PricingSettings = PricingSettings(),
) -> DataFrame:
    """Score every tested price of the top cabinets' high-demand products, and publish ``prices``."""
    transactions = load_prepared_transactions(
        spark, data, settings.start_date, settings.organizations
    )
    prices = materialize(score_price_arms(transactions, settings))
    publish_csv(prices, output_dir, "prices")
    return prices


@dataclass(frozen=True)
class ElasticitySettings:
    start_date: date = START_DATE
    organizations: Sequence[str] | None = None


def estimate_elasticities(
    spark: SparkSession,
    data: TableSource,
    output_dir: str,
    settings: ElasticitySettings = ElasticitySettings(),
) -> DataFrame:
    """Estimate the price elasticity of each category's daily demand, and publish ``elasticities``."""
    with short_lived_scratch(spark):
        transactions = load_prepared_transactions(
            spark, data, settings.start_date, settings.organizations
        )
        return publish_all(
            output_dir, elasticities=estimate_price_elasticities(transactions)
        )["elasticities"]

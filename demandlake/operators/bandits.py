"""Price selection as a multi-armed bandit, by sampling from each price's demand distribution.

Spark aggregates sales to one short price list per cabinet and product, and each task samples its lists in vectorized
batches. Every draw is keyed by product, price and round, so results don't depend on partitioning or task retries.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.functions.draws import sample_gamma, derive_subkeys, uniform
from demandlake.operators.joins import repartition_across_cores
from demandlake.operators.pricing import (
    ARM_KEYS,
    PRICED_PRODUCT_KEYS,
    prior,
    non_negative_demand,
)
from demandlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Enough draws to keep the standard error of a win probability under 0.008.
N_DRAWS = 4000
N_ROUNDS = 150

MAX_BATCH_VALUES = 1 << 14


class _ArmBatch:
    """The arms of multiple products as flat arrays, in ascending price order within each product."""

    def __init__(self, arm_lists: pa.ListArray):
        arms = arm_lists.flatten()
        self.price, self.seen, self.alpha, self.beta = (
            arms.field(name).to_numpy().astype(float)
            for name in ("price", "seen", "alpha", "beta")
        )
        self.key = arms.field("key").to_numpy().view(np.uint64)
        self.product = arm_lists.value_parent_indices().to_numpy()
        self.bounds = np.searchsorted(self.product, np.arange(len(arm_lists) + 1))
        self.firsts = self.bounds[:-1]

    def best(self, values: np.ndarray) -> np.ndarray:
        """Return the index of each product's highest-valued arm along the last axis. Ties go to the lowest price."""
        is_max = (
            values
            == np.maximum.reduceat(values, self.firsts, axis=-1)[..., self.product]
        )
        indices = np.where(is_max, np.arange(len(self.key)), len(self.key))
        return np.minimum.reduceat(indices, self.firsts, axis=-1)


def _simulate_per_product(
    arms: DataFrame, simulate: Callable, output_cols: list[str], seed: int
) -> DataFrame:
    """Apply ``simulate`` to each ``_ArmBatch``. It must return one array per column in ``output_cols``."""

    def simulate_batch(arm_lists: pa.Array) -> pa.Array:
        batch = _ArmBatch(arm_lists)
        return pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(batch.bounds, values)
                for values in simulate(batch)
            ],
            output_cols,
        )

    simulate_udf = F.arrow_udf(
        simulate_batch, ", ".join(f"{name} array<double>" for name in output_cols)
    )
    rng_key = F.xxhash64(F.lit(seed), *ARM_KEYS).alias("key")
    arm = F.struct(
        "price", "demand", non_negative_demand().alias("seen"), "alpha", "beta", rng_key
    )
    arm_cols = [
        f"arm.{name}"
        for name in ("price", "demand", "alpha", "beta")
        if name not in output_cols
    ]
    return (
        repartition_across_cores(arms, *PRICED_PRODUCT_KEYS)
        .groupBy(*PRICED_PRODUCT_KEYS)
        .agg(F.sort_array(F.collect_list(arm)).alias("arms"))
        .withColumn("results", simulate_udf("arms"))
        .select(
            *PRICED_PRODUCT_KEYS, "results", F.posexplode("arms").alias("place", "arm")
        )
        .selectExpr(
            *PRICED_PRODUCT_KEYS,
            *arm_cols,
            *[f"nanvl(results.{c}[place], NULL) AS {c}" for c in output_cols],
        )
    )


def _sample_demand(arms: _ArmBatch, keys: np.ndarray) -> np.ndarray:
    """Sample from Beta(alpha, beta) as X / (X + Y), where X ~ Gamma(alpha) and Y ~ Gamma(beta)."""
    x = sample_gamma(derive_subkeys(keys, 0), arms.alpha)
    y = sample_gamma(derive_subkeys(keys, 1), arms.beta)
    return x / np.maximum(x + y, np.finfo(float).tiny)


def _sample_revenue(arms: _ArmBatch, keys: np.ndarray) -> np.ndarray:
    return sample_gamma(keys, arms.alpha) * (arms.price / arms.beta)


def _estimate_win_probabilities(
    draw: Callable, n_draws: int, arms: _ArmBatch
) -> tuple[np.ndarray]:
    wins = np.zeros(len(arms.key))
    chunk_size = max(1, MAX_BATCH_VALUES // len(wins))
    for start in range(0, n_draws, chunk_size):
        keys = derive_subkeys(
            arms.key, np.arange(start, min(start + chunk_size, n_draws))[:, None]
        )
        wins += np.bincount(arms.best(draw(arms, keys)).ravel(), minlength=len(wins))
    return (wins / n_draws,)


def demand_win_chance(
    arms: DataFrame,
    prior_method: str = "informative_priors",
    n_draws: int = N_DRAWS,
    seed: int = 0,
) -> DataFrame:
    """Estimate each price's probability of having the highest demand, with demand share as Beta(alpha, beta)."""
    prior_df = arms.withColumns(prior(prior_method))
    return _simulate_per_product(
        prior_df,
        partial(_estimate_win_probabilities, _sample_demand, n_draws),
        ["win_chance"],
        seed,
    )


def revenue_win_chance(
    arms: DataFrame,
    prior_method: str = "mean_based",
    n_draws: int = N_DRAWS,
    seed: int = 0,
) -> DataFrame:
    """Estimate each price's probability of earning the highest revenue under Gamma-distributed demand.

    The prior is updated once, with the demand observed at that price. Ties go to the lowest price.
    """
    priors = prior(prior_method)
    posterior_df = arms.withColumns(
        {"alpha": priors["alpha"] + non_negative_demand(), "beta": priors["beta"] + 1}
    )
    return _simulate_per_product(
        posterior_df,
        partial(_estimate_win_probabilities, _sample_revenue, n_draws),
        ["win_chance"],
        seed,
    )


def _simulate_bandit_rounds(n_rounds: int, arms: _ArmBatch) -> tuple[np.ndarray, ...]:
    picks, demand_sum = np.zeros((2, len(arms.key)))
    revenue = arms.price * arms.seen
    explore_keys = derive_subkeys(arms.key[arms.firsts], 0)
    for round_no in range(1, n_rounds + 1):
        sampled_demand = sample_gamma(
            derive_subkeys(arms.key, round_no), arms.alpha + demand_sum
        ) / (arms.beta + picks)
        demand = np.where(
            (uniform(explore_keys, round_no) < 0.5)[arms.product],
            sampled_demand,
            arms.seen,
        )
        revenue = arms.price * demand
        best_arms = arms.best(revenue)
        picks[best_arms] += 1
        demand_sum[best_arms] += demand[best_arms]
    total = np.add.reduceat(revenue, arms.firsts)[arms.product]
    return (
        picks,
        arms.alpha + demand_sum,
        arms.beta + picks,
        revenue / np.where(total == 0, np.nan, total),
    )


def thompson_rounds(
    arms: DataFrame,
    prior_method: str = "mean_based",
    n_rounds: int = N_ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Select each product's highest-revenue price in each of ``n_rounds`` rounds, and count each price's ``picks``.

    With equal probability, a round uses the observed demand or samples it from the Gamma posteriors; the selected
    price's posterior is then updated. ``optimal_price_prob`` is a price's share of the last round's revenue.
    """
    output_cols = ["picks", "alpha", "beta", "optimal_price_prob"]
    prior_df = arms.withColumns(prior(prior_method))
    simulated_df = _simulate_per_product(
        prior_df, partial(_simulate_bandit_rounds, n_rounds), output_cols, seed
    )
    return simulated_df.withColumn("picks", F.col("picks").cast("int")).select(
        *ARM_KEYS, "demand", *output_cols
    )


def select_best_prices(win_probs_df: DataFrame) -> DataFrame:
    """Return the price with the highest ``win_chance`` for each product. Ties go to the lowest price."""
    best = F.max_by(
        F.struct("price", "demand", "win_chance"),
        F.struct("win_chance", -F.col("price")),
    )
    return (
        win_probs_df.groupBy(*PRICED_PRODUCT_KEYS)
        .agg(best.alias("best"))
        .select(*PRICED_PRODUCT_KEYS, "best.*")
    )

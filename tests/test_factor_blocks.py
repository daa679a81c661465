"""Tests for latent factors of a matrix with far more customers than offers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlake.operators import factors
from demandlake.operators.offers import OfferMatrix
from demandlake.scratch import materialize
from tests.support import collect_sorted_rows, traffic

N_CUSTOMERS = 20_000


@pytest.fixture(scope="module")
def matrix(spark):
    columns = ["string(id div 4) AS customer_id", "pmod(xxhash64(id), 40) AS offer_id"]
    cells_df = materialize(spark.range(4 * N_CUSTOMERS).selectExpr(*columns).distinct())
    offers_df = cells_df.groupBy("offer_id").agg(F.count("*").alias("n_customers"))
    return OfferMatrix(
        materialize(offers_df.withColumn("offer", F.col("offer_id").cast("string"))),
        cells_df,
    )


def inner_products(matrix) -> np.ndarray:
    vectors = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(
                factors.compute_latent_factors(matrix), "offer", "factors"
            )
        ]
    )
    return vectors @ vectors.T


def test_factorization_avoids_shuffling_customer_vectors_and_is_invariant_to_cell_limit(
    spark, matrix, monkeypatch
):
    with traffic(spark) as io_metrics:
        blockwise_gram = inner_products(matrix)
    assert 0 < io_metrics["shuffled"] + io_metrics["written"] < 240 * N_CUSTOMERS
    monkeypatch.setattr(factors, "MAX_CUSTOMER_CELLS", 3)
    assert inner_products(matrix) == pytest.approx(blockwise_gram, abs=1e-5)

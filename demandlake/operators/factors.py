"""Latent factors for offers, from a truncated singular value decomposition (SVD) of the offer-customer matrix.

MLlib's SVD keeps one side's vectors on a single machine, and both dimensions grow with the fleet. This module instead
uses subspace iteration (Halko et al., 2011), keeping all vectors distributed and collecting only a small Gram matrix.
Customers are partitioned into blocks. In each iteration, a block receives each of its offers' vectors once and
returns one partial sum per offer, so no vector is shuffled or stored per customer or cell.
Customers at the same location buy the same offers, so co-locating them replicates each offer to fewer blocks.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.functions.matrices import as_list_array, as_matrix, sum_over_batches
from demandlake.operators.breadth import split_by_customer_size
from demandlake.operators.joins import join_lookup
from demandlake.operators.offers import OfferMatrix
from demandlake.scratch import CheckpointChain, materialize

N_FACTORS = 20

# Extra basis vectors speed up convergence of the leading factors.
OVERSAMPLING_FACTORS = 40

# Squared singular values below this fraction of the largest are treated as rounding noise.
RANK_TOLERANCE = 1e-10

# Approximate maximum cells per block. Customers with more than MAX_CUSTOMER_CELLS are handled outside the blocks.
BLOCK_CELLS = 2_000_000
MAX_CUSTOMER_CELLS = 10_000


def _multiply_by_matrix(vector_col: str, matrix: np.ndarray) -> Column:
    def multiply(rows: pa.Array) -> pa.Array:
        return as_list_array(as_matrix(rows) @ matrix)

    return F.arrow_udf(multiply, "array<double>")(vector_col)


def _compute_gram_matrix(rows: DataFrame, vector: Column, width: int) -> np.ndarray:
    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        block = as_matrix(batch[0])
        return block.T @ block

    return sum_over_batches(rows.select(vector), compute_batch_gram, (width, width))


def _vector_sum(width: int) -> Column:
    return F.expr(
        f"array({', '.join(f'sum(vector[{i}])' for i in range(width))}) AS vector"
    )


def _sum_vectors_by_target(
    cells: DataFrame, vectors: DataFrame, source: str, target: str, width: int
) -> DataFrame:
    """Join ``vectors`` to ``cells`` on ``source`` and sum them element-wise per ``target``."""
    return (
        join_lookup(cells, vectors, [source], salt_by=target)
        .groupBy(target)
        .agg(_vector_sum(width))
    )


def _assign_blocks(
    cells: DataFrame, homes: DataFrame | None, n_blocks: int
) -> DataFrame:
    """Assign each customer's cells to one ``block``. Blocks are balanced, so a large home location spans several."""
    if homes is None:
        return cells.withColumn("block", F.pmod(F.hash("customer_id"), F.lit(n_blocks)))
    by_home = cells.join(materialize(homes), "customer_id", "left").repartitionByRange(
        n_blocks, "home", "customer_id"
    )
    return by_home.withColumn("block", F.spark_partition_id())


class _BlockedMatrix:
    """Block-partitioned offer-customer matrix.

    Holds ``baskets`` by block, an offer-to-blocks routing table (``routes``), and the cells of ``wide`` customers.
    """

    def __init__(self, cells: DataFrame, homes: DataFrame | None):
        n_blocks = max(
            cells.sparkSession.sparkContext.defaultParallelism,
            math.ceil(cells.count() / BLOCK_CELLS),
        )
        narrow, self.wide = split_by_customer_size(cells, MAX_CUSTOMER_CELLS)
        by_customer = _assign_blocks(narrow, homes, n_blocks).groupBy(
            "block", "customer_id"
        )
        self.baskets = materialize(
            by_customer.agg(F.collect_list("offer_id").alias("offers")).drop(
                "customer_id"
            )
        )
        routes = self.baskets.select(
            "block", F.explode("offers").alias("offer_id")
        ).distinct()
        self.routes = materialize(
            routes.groupBy("offer_id").agg(F.collect_list("block").alias("blocks"))
        )

    def image(self, basis: DataFrame, width: int) -> DataFrame:
        """Compute ``A @ A.T @ basis``, where A is this matrix. ``basis`` must include each offer's ``blocks``."""

        def multiply_block(baskets: pa.Table, vectors: pa.Table) -> pa.Table:
            offer_ids = vectors["offer_id"].combine_chunks()
            offer_lists = baskets["offers"].combine_chunks()
            offer_idx = (
                pc.index_in(offer_lists.flatten(), offer_ids).to_numpy().astype(np.intp)
            )
            customer_idx = pc.list_parent_indices(offer_lists).to_numpy()
            sums = np.empty((len(offer_ids), width))
            for i, values in enumerate(as_matrix(vectors["vector"].combine_chunks()).T):
                sums[:, i] = np.bincount(
                    offer_idx,
                    np.bincount(customer_idx, values.take(offer_idx)).take(
                        customer_idx
                    ),
                )
            return pa.table({"offer_id": offer_ids, "vector": as_list_array(sums)})

        by_block = basis.select(
            "offer_id", "vector", F.explode("blocks").alias("block")
        ).groupBy("block")
        sums = (
            self.baskets.groupBy("block")
            .cogroup(by_block)
            .applyInArrow(multiply_block, "offer_id long, vector array<double>")
        )
        if self.wide is not None:
            wide_basis = materialize(
                basis.join(self.wide, "offer_id", "semi").select("offer_id", "vector")
            )
            customer_sums = materialize(
                _sum_vectors_by_target(
                    self.wide, wide_basis, "offer_id", "customer_id", width
                )
            )
            sums = sums.union(
                _sum_vectors_by_target(
                    self.wide, customer_sums, "customer_id", "offer_id", width
                )
            )
        return sums.groupBy("offer_id").agg(_vector_sum(width))


def _apply_gram_operator(
    blocks: _BlockedMatrix, basis: DataFrame, width: int
) -> DataFrame:
    """Join each offer's basis ``vector`` with its row of ``A @ A.T @ basis``, named ``image``."""
    return basis.join(
        blocks.image(basis, width).withColumnRenamed("vector", "image"), "offer_id"
    )


def _solve_rayleigh_ritz(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply the Rayleigh-Ritz method, given the Gram matrix of a basis and its image.

    Return the squared singular values in descending order, the basis coefficients of the corresponding
    unit Ritz vectors, and the relative residual of each."""
    (basis_gram, cross_gram), (_, image_gram) = (
        np.hsplit(half, 2) for half in np.vsplit(gram, 2)
    )

    def truncated_eigh(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values, vectors = np.linalg.eigh(matrix)
        significant_idx = np.flatnonzero(values > RANK_TOLERANCE * values[-1])[::-1]
        return values[significant_idx], vectors[:, significant_idx]

    gram_eigvals, gram_eigvecs = truncated_eigh(basis_gram)
    whitening = gram_eigvecs / np.sqrt(gram_eigvals)
    eigvals, rotation = truncated_eigh(whitening.T @ cross_gram @ whitening)
    coeffs = whitening @ rotation
    return (
        eigvals,
        coeffs,
        np.sqrt(np.abs(np.diag(coeffs.T @ image_gram @ coeffs) / eigvals**2 - 1)),
    )


def compute_latent_factors(
    matrix: OfferMatrix,
    n_factors: int = N_FACTORS,
    tolerance: float = 0.02,
    max_steps: int = 500,
    seed: int = 0,
    homes: DataFrame | None = None,
) -> DataFrame:
    """Return ``offer``, ``n_customers`` and latent ``factors`` for each offer.

    ``factors`` holds the offer's entries in the leading left singular vectors, scaled by their singular values.
    A matrix with rank below ``n_factors`` yields fewer factors, and an empty matrix yields no rows.

    Iteration stops once the relative residual ``norm(A @ A.T @ u - s**2 * u) / s**2`` is at most ``tolerance`` for
    every returned singular vector u with value s. Raises ``ArithmeticError`` if that takes more than ``max_steps``.

    ``homes`` must have at most one ``home`` per ``customer_id``. It affects performance only, not results.
    """
    offers = matrix.offers.select("offer_id", "offer", "n_customers")
    if offers.isEmpty():
        return offers.select(
            "offer", "n_customers", F.array().cast("array<double>").alias("factors")
        )
    cells = materialize(matrix.cells).select("offer_id", "customer_id")
    blocks = _BlockedMatrix(cells, homes)
    width = n_factors + OVERSAMPLING_FACTORS
    random_vector = F.transform(
        F.sequence(F.lit(1), F.lit(width)),
        lambda i: F.xxhash64(F.lit(seed), "offer", i) / 2.0**63,
    )
    next_basis = offers.join(blocks.routes, "offer_id", "left").select(
        "offer_id", "blocks", random_vector.alias("vector")
    )
    checkpoints = CheckpointChain(offers.sparkSession)
    for _ in range(max_steps):
        basis = checkpoints.store(
            partial(_apply_gram_operator, blocks, next_basis, width)
        )
        eigvals, coeffs, residuals = _solve_rayleigh_ritz(
            _compute_gram_matrix(basis, F.concat("vector", "image"), 2 * width)
        )
        if residuals[:n_factors].max() <= tolerance:
            factors = _multiply_by_matrix(
                "vector", (coeffs * np.sqrt(eigvals))[:, :n_factors]
            )
            return offers.join(
                basis.select("offer_id", factors.alias("factors")), "offer_id"
            ).drop("offer_id")
        next_basis = basis.select(
            "offer_id",
            "blocks",
            _multiply_by_matrix("image", coeffs / eigvals).alias("vector"),
        )
        width = len(eigvals)
    raise ArithmeticError(f"the factors have not converged in {max_steps} steps")

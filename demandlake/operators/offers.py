"""Offers (single products or small bundles) and the sparse offer-customer interaction matrix."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.functions.exact import as_fraction, floor_share, integer_divide
from demandlake.functions.nulls import all_not_null
from demandlake.operators.joins import join_lookup
from demandlake.operators.purchases import CLUSTER_COLUMN
from demandlake.operators.ranking import number_rows, with_ordered_id
from demandlake.scratch import materialize
from demandlake.session import run_in_parallel

MAX_BUNDLE_SIZE = 5
BUNDLE_SEPARATOR = " + "
POPULARITY_QUANTILE = 0.8

OFFER_KEYS = [CLUSTER_COLUMN, "offer"]
CUSTOMER_KEYS = [CLUSTER_COLUMN, "customer_id"]


@dataclass(frozen=True)
class OfferMatrix:
    """Sparse matrix of popular offers by customer.

    ``offers`` has each offer's ``interactions``, ``threshold``, ``n_customers`` and an ``offer_id`` assigned
    in name order. ``cells`` has one row per ``offer_id`` and customer, with the offer's ``n_customers``.
    """

    offers: DataFrame
    cells: DataFrame


def offer_name(products_col: str) -> Column:
    """Build a canonical offer name that is independent of product order."""
    return F.array_join(F.sort_array(products_col), BUNDLE_SEPARATOR)


def offer_products(offer_col: str) -> Column:
    return F.split(offer_col, re.escape(BUNDLE_SEPARATOR))


def build_order_baskets(order_lines: DataFrame) -> DataFrame:
    """Collect each order's sorted distinct products and classify the basket as single, bundle or oversize."""
    basket_size = F.size("products")
    basket_kind = (
        F.when(basket_size == 1, "single")
        .when(basket_size <= MAX_BUNDLE_SIZE, "bundle")
        .otherwise("oversize")
    )
    return (
        order_lines.where(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("name_clean")).alias("products"))
        .withColumns({"n_products": basket_size, "basket_kind": basket_kind})
    )


def interactions(order_lines: DataFrame) -> DataFrame:
    """Return one row per customer and bundle order, and one per customer and product ever bought on its own.

    Orders too large to be a bundle are a weak preference signal and are dropped. Order sizes are computed
    first, so no product list is collected for those orders.
    """
    order_keys = [CLUSTER_COLUMN, "order_id"]
    multi_product_orders = materialize(
        order_lines.where(all_not_null("order_id"))
        .groupBy(*order_keys)
        .agg(F.count_distinct("name_clean").alias("order_size"))
        .where("order_size > 1")
    )
    is_single = F.col("order_size").isNull()
    return (
        join_lookup(
            order_lines.select(*order_keys, "customer_id", "name_clean"),
            multi_product_orders,
            order_keys,
            "left",
        )
        .where(is_single | (F.col("order_size") <= MAX_BUNDLE_SIZE))
        .groupBy(
            *CUSTOMER_KEYS,
            F.when(~is_single, F.col("order_id")).alias("order_id"),
            F.when(is_single, F.col("name_clean")).alias("lone_product"),
        )
        .agg(F.collect_set("name_clean").alias("products"))
        .withColumns(
            {"offer": offer_name("products"), "n_products": F.size("products")}
        )
        .drop("lone_product", "products")
    )


def _compute_popularity_thresholds(offers: DataFrame, quantile: float) -> DataFrame:
    """Compute the floor of the exact, linearly interpolated quantile of ``interactions`` per cluster.

    The quantile is derived from a histogram of counts. At most sqrt(2N) distinct counts can sum to N, so the
    histogram stays small regardless of the number of offers.
    """
    cluster_window = Window.partitionBy(CLUSTER_COLUMN)
    histogram = (
        offers.groupBy(CLUSTER_COLUMN, "interactions")
        .count()
        .withColumn(
            "passed", F.sum("count").over(cluster_window.orderBy("interactions"))
        )
        .withColumn("last", F.sum("count").over(cluster_window) - 1)
    )
    fraction = as_fraction(quantile)
    lower_index = floor_share(F.col("last"), fraction)
    remainder = F.col("last") * fraction.numerator % fraction.denominator

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("passed") > position, F.col("interactions")))

    lower = value_at(lower_index)
    upper = value_at(F.least(lower_index + 1, "last"))
    threshold = lower + integer_divide(
        (upper - lower) * remainder, fraction.denominator
    )
    return (
        histogram.groupBy(CLUSTER_COLUMN, "last")
        .agg(threshold.alias("threshold"))
        .drop("last")
    )


def _filter_popular(offers: DataFrame, quantile: float) -> DataFrame:
    cluster_thresholds = F.broadcast(_compute_popularity_thresholds(offers, quantile))
    return offers.join(cluster_thresholds, CLUSTER_COLUMN).where(
        "interactions >= threshold"
    )


def select_popular_offers(
    interactions_df: DataFrame, quantile: float = POPULARITY_QUANTILE
) -> DataFrame:
    """Return the offers whose interaction count is at or above their cluster's quantile, including ties."""
    return _filter_popular(
        materialize(
            interactions_df.groupBy(*OFFER_KEYS).agg(F.count("*").alias("interactions"))
        ),
        quantile,
    )


def build_offer_matrix(
    interactions_df: DataFrame,
    quantile: float = POPULARITY_QUANTILE,
    stored: bool = True,
) -> OfferMatrix:
    """Build the matrix of popular offers from ``interactions`` output.

    The cells are materialized if ``stored`` is true; otherwise their join is recomputed on each use.
    """
    counts = materialize(interactions_df.groupBy(*OFFER_KEYS, "customer_id").count())
    totals = counts.groupBy(*OFFER_KEYS).agg(
        F.sum("count").alias("interactions"), F.count("*").alias("n_customers")
    )
    offers = with_ordered_id(_filter_popular(totals, quantile), OFFER_KEYS, "offer_id")
    cells = join_lookup(counts, offers, OFFER_KEYS).select(
        *CUSTOMER_KEYS, "offer_id", "n_customers"
    )
    return OfferMatrix(offers, materialize(cells) if stored else cells)


def to_coordinate_format(matrix: OfferMatrix) -> DataFrame:
    """Convert the matrix to coordinate (COO) format, with zero-based row and column indices in name order."""

    def add_index(df: DataFrame, sort_col: str, index_col: str) -> DataFrame:
        indexed = number_rows(df, [sort_col], within=[CLUSTER_COLUMN])
        return materialize(
            indexed.withColumnRenamed("position", index_col).drop("n_rows")
        )

    offers, customers = run_in_parallel(
        matrix.cells.sparkSession,
        [
            lambda: add_index(
                matrix.offers.select(*OFFER_KEYS, "offer_id"), "offer", "offer_index"
            ),
            lambda: add_index(
                matrix.cells.select(*CUSTOMER_KEYS).distinct(),
                "customer_id",
                "customer_index",
            ),
        ],
    )
    cells = join_lookup(
        join_lookup(matrix.cells, offers, [CLUSTER_COLUMN, "offer_id"]),
        customers,
        CUSTOMER_KEYS,
    )
    return cells.select(*OFFER_KEYS, "customer_id", "offer_index", "customer_index")


def matrix_sparsity(matrix: OfferMatrix, per_cluster: bool = False) -> DataFrame:
    """Return the matrix's shape and sparsity (fraction of empty cells). Sparsity is null for an empty matrix."""
    return (
        matrix.cells.groupBy([CLUSTER_COLUMN] if per_cluster else [])
        .agg(
            F.count_distinct("offer_id").alias("n_offers"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.count("*").alias("n_filled"),
        )
        .withColumn(
            "sparsity",
            F.expr("1 - try_divide(n_filled, double(n_offers) * n_customers)"),
        )
    )

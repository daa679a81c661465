"""Recommender queries: individual fleet-wide pipeline stages and end-to-end recommendation jobs."""

from pyspark.sql import DataFrame, SparkSession

from demandlake.operators import (
    assortment,
    content,
    copurchase,
    factors,
    hybrid,
    minhash,
    offers,
    products,
)
from demandlake.operators.purchases import (
    CLUSTER_COLUMN,
    assign_single_cluster,
    get_customer_home_sites,
    filter_named_products,
    filter_valid_purchases,
)
from demandlake.operators.vector_index import with_nearest_neighbours
from demandlake.plans import customers, neighbour_backtest, recommend
from demandlake.scratch import output_path
from demandlake.sources.tables import read_optional_table, read_transactions


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_single_cluster(
        filter_named_products(
            filter_valid_purchases(read_transactions(spark, data_dir))
        )
    )


def _build_offer_matrix(spark: SparkSession, data_dir: str) -> offers.OfferMatrix:
    return offers.build_offer_matrix(offers.interactions(_lines(spark, data_dir)))


def _build_recommender(spark: SparkSession, data_dir: str) -> recommend.Recommender:
    return recommend.Recommender(
        _lines(spark, data_dir), read_optional_table(spark, data_dir, "stop_words")
    )


def recommender_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed purchases by known customers, with an engagement flag."""
    return filter_valid_purchases(read_transactions(spark, data_dir)).select(
        "line_id",
        "order_id",
        "sold_at",
        "device_name",
        "customer_id",
        "barcode",
        "name_clean",
        "category",
        "total_sum_euro",
        "engagement",
    )


def recent_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products each cabinet sold in the last 30% of its active period."""
    return assortment.get_recent_assortment(_lines(spark, data_dir)).drop(
        CLUSTER_COLUMN, "cents"
    )


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each order's distinct products and classify the basket as single, bundle or oversize."""
    return offers.build_order_baskets(_lines(spark, data_dir))


def bundle_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer-offer interactions, treating each small multi-product order as one bundle."""
    return offers.interactions(_lines(spark, data_dir)).drop(CLUSTER_COLUMN)


def popular_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products and bundles with interaction counts at or above the 0.8 quantile."""
    return offers.select_popular_offers(
        offers.interactions(_lines(spark, data_dir))
    ).drop(CLUSTER_COLUMN)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer-customer matrix for popular offers in sparse coordinate (COO) format."""
    return offers.to_coordinate_format(_build_offer_matrix(spark, data_dir)).drop(
        CLUSTER_COLUMN
    )


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sparsity of the offer-customer matrix for popular offers."""
    return offers.matrix_sparsity(_build_offer_matrix(spark, data_dir))


def jaccard_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each popular offer's ten nearest neighbours by Jaccard similarity of customer sets."""
    return copurchase.nearest_offers(_build_offer_matrix(spark, data_dir)).drop(
        CLUSTER_COLUMN
    )


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each popular offer's ten nearest neighbours by cosine distance over customers."""
    return copurchase.cosine_neighbours(_build_offer_matrix(spark, data_dir)).drop(
        CLUSTER_COLUMN
    )


def jaccard_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use MinHash to find pairs of popular offers whose customer sets have Jaccard similarity of at least 0.2."""
    return minhash.find_overlapping_offers(_build_offer_matrix(spark, data_dir)).drop(
        CLUSTER_COLUMN
    )


def jaccard_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use MinHash to find up to ten neighbours per popular offer with Jaccard similarity of at least 0.2."""
    matrix = _build_offer_matrix(spark, data_dir)
    return minhash.nearest_offers_from_pairs(
        minhash.find_similar_pairs(matrix), matrix
    ).drop(CLUSTER_COLUMN)


def offer_latent_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20 latent factors per popular offer from customer interactions, so any two offers can be compared."""
    return factors.compute_latent_factors(
        _build_offer_matrix(spark, data_dir),
        homes=get_customer_home_sites(_lines(spark, data_dir)),
    )


def latent_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each popular offer's ten approximate nearest neighbours using a vector index over latent factors."""
    return with_nearest_neighbours(
        offer_latent_factors(spark, data_dir), "offer", "factors"
    )


def product_tercile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each product with its price and order count terciles: low, medium or high."""
    return products.assign_tercile_labels(_lines(spark, data_dir)).drop(CLUSTER_COLUMN)


def product_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer and order counts per product."""
    return products.estimate_reach(_lines(spark, data_dir))


def tercile_edges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the catalogue's tercile boundaries for price and order count."""
    return products.estimate_tercile_edges(_lines(spark, data_dir)).drop(CLUSTER_COLUMN)


def content_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a content profile of attributes and labels for each product and site."""
    profiles = products.build_content_profiles(_lines(spark, data_dir))
    return profiles.select(
        "name_clean", *products.ATTRIBUTE_COLUMNS, "mean_price", *products.LABEL_COLUMNS
    )


def content_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each product profile."""
    profiles = products.build_content_profiles(_lines(spark, data_dir))
    weights = content.compute_tfidf_weights(
        profiles, read_optional_table(spark, data_dir, "stop_words")
    )
    return weights.select("name_clean", *products.ATTRIBUTE_COLUMNS, "term", "weight")


def content_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's five nearest neighbours by attribute similarity."""
    return (
        _build_recommender(spark, data_dir)
        .content.nearest_products()
        .drop(CLUSTER_COLUMN)
    )


def hybrid_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten neighbours per popular product, blending collaborative and content-based results."""
    return hybrid.hybrid_neighbours(
        _build_recommender(spark, data_dir).neighbour_lists(hybrid.LIST_LENGTH)
    ).drop(CLUSTER_COLUMN)


def recommendation_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure catalogue coverage for the collaborative, content-based and hybrid strategies."""
    return hybrid.compute_list_diversity(
        _build_recommender(spark, data_dir).neighbour_lists(hybrid.LIST_LENGTH)
    ).drop(CLUSTER_COLUMN)


def recommender_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighbour method's hit rate on products that customers first bought after the training period."""
    return neighbour_backtest.compute_hit_rates(
        _lines(spark, data_dir), read_optional_table(spark, data_dir, "stop_words")
    )


def top_tail_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate ten slots among each cabinet's recent best sellers and pair those products with its worst sellers."""
    return assortment.rank_top_and_bottom_products(
        assortment.get_recent_assortment(_lines(spark, data_dir))
    ).drop(CLUSTER_COLUMN)


def merged_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each cabinet's best sellers that share customers and pair each result with a product to remove."""
    return (
        recommend.Recommender(_lines(spark, data_dir))
        .merged_top_products()
        .drop(CLUSTER_COLUMN)
    )


def quota_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select offers to fill each best seller's slot quota in every cabinet."""
    return _build_recommender(spark, data_dir).plan().picks.drop(CLUSTER_COLUMN)


def recommend_assortment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend new products and bundles for each high-performing cabinet using fleet-wide data."""
    return recommend.run(
        spark, data_dir, output_path(spark, "recommend")
    ).recommendations


def customer_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten offers per known customer, each containing a product they have not purchased."""
    return customers.run(spark, data_dir, output_path(spark, "customers"))


def cabinets_without_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cabinets skipped by the fleet-wide run, with the reason for each."""
    purchases = recommend.load_prepared_purchases(spark, data_dir)
    return recommend.recommend(
        purchases, read_optional_table(spark, data_dir, "stop_words")
    ).skipped_cabinets


def recommend_by_cluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend new products and bundles for each high-performing cabinet using its cluster of similar cabinets."""
    return recommend.run_by_cluster(
        spark, data_dir, output_path(spark, "recommend-by-cluster")
    ).recommendations

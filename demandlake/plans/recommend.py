"""Assortment job: recommend products and bundles to add to each cabinet, and candidates for removal."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.operators import assortment, hybrid, minhash, offers
from demandlake.operators.assortment import CABINET_KEYS
from demandlake.operators.cabinets import rank_cabinets, summarize_sales
from demandlake.operators.content import ContentIndex
from demandlake.operators.copurchase import nearest_offers
from demandlake.operators.joins import join_lookup
from demandlake.operators.prepare import START_DATE
from demandlake.operators.products import ATTRIBUTE_COLUMNS, build_content_profiles
from demandlake.operators.purchases import (
    CLUSTER_COLUMN,
    PRODUCT_KEYS,
    assign_single_cluster,
    filter_named_products,
    filter_valid_purchases,
)
from demandlake.plans.clustering import ClusterSettings, cluster_cabinets
from demandlake.plans.inputs import load_prepared_transactions
from demandlake.scratch import materialize, short_lived_scratch
from demandlake.session import run_in_parallel
from demandlake.sources.sinks import publish_all
from demandlake.sources.tables import TableSource, read_optional_table


@dataclass(frozen=True)
class RecommendSettings:
    """Settings for the assortment job.

    Only the top ``cabinet_share`` of cabinets by revenue are eligible, and each gets at least ``min_offers``
    recommendations or none. A best seller is merged with other best sellers among its ``merge_depth`` nearest
    offers. The candidate search is widened up to ``patience`` times before a product's slots are released.

    Setting ``min_similarity`` switches to a MinHash search for co-purchase neighbours at or above that threshold.
    Use it when the catalogue is too large for the exact search.
    """

    start_date: date = START_DATE
    organizations: Sequence[str] | None = None
    product_column: str = "name_clean"
    customer_column: str = "customer_id"
    cabinet_share: float = 0.70
    popularity_quantile: float = offers.POPULARITY_QUANTILE
    recent_share: float = assortment.RECENT_SHARE
    top_product_share: float = assortment.TOP_PRODUCT_SHARE
    n_slots: int = assortment.N_SLOTS
    merge_depth: int = 3
    patience: int = assortment.PATIENCE
    min_offers: int = 3
    min_similarity: float | None = None


@dataclass(frozen=True)
class ClusteredSettings(RecommendSettings, ClusterSettings):
    """Combined settings for running the clustering job followed by the assortment job."""


@dataclass(frozen=True)
class AssortmentPlan:
    """Each cabinet's best and worst sellers, its merged best sellers, and the offers selected for them."""

    top_tail: DataFrame
    merged: DataFrame
    picks: DataFrame


@dataclass(frozen=True)
class Recommendations:
    """Output tables of a run, each published under its field name."""

    recommendations: DataFrame
    top_products: DataFrame
    skipped_cabinets: DataFrame
    matrix_sparsity: DataFrame


class Recommender:
    """Hybrid recommender over purchases with a ``cluster_id`` column. Derived tables are built lazily and cached."""

    def __init__(
        self,
        purchases: DataFrame,
        stop_words: DataFrame | None = None,
        settings=RecommendSettings(),
    ):
        self._bought = purchases
        self._lines = filter_named_products(purchases)
        self._spark = purchases.sparkSession
        self._stop_words = stop_words
        self._settings = settings

    @cached_property
    def cabinets(self) -> DataFrame:
        summary = summarize_sales(self._bought, CABINET_KEYS)
        return rank_cabinets(
            summary, self._settings.cabinet_share, within=[CLUSTER_COLUMN]
        )

    @cached_property
    def matrix(self) -> offers.OfferMatrix:
        return offers.build_offer_matrix(
            offers.interactions(self._lines),
            self._settings.popularity_quantile,
            stored=False,
        )

    @cached_property
    def content(self) -> ContentIndex:
        return ContentIndex(build_content_profiles(self._lines), self._stop_words)

    @cached_property
    def stocked(self) -> DataFrame:
        return materialize(
            assortment.get_recent_assortment(self._lines, self._settings.recent_share)
        )

    @cached_property
    def _overlapping(self) -> DataFrame:
        return minhash.find_similar_pairs(
            self.matrix, minhash.LshConfig(self._settings.min_similarity)
        )

    def by_customers(
        self, depth: int, query_offers: DataFrame | None = None
    ) -> DataFrame:
        """Return co-purchase neighbours for all offers, or for ``query_offers`` up to each row's ``depth``."""
        if self._settings.min_similarity is None:
            return nearest_offers(self.matrix, depth, wanted=query_offers)
        neighbours = minhash.nearest_offers_from_pairs(
            self._overlapping, self.matrix, depth
        )
        if query_offers is None:
            return neighbours
        return (
            neighbours.join(query_offers, offers.OFFER_KEYS)
            .where("neighbour_rank <= depth")
            .drop("depth")
        )

    def neighbour_lists(self, k: int) -> DataFrame:
        """Return the top ``k`` co-purchase and content neighbours of every product that is a popular offer."""
        copurchase_neighbours, content_neighbours = run_in_parallel(
            self._spark,
            [lambda: self.by_customers(k), lambda: self.content.nearest_products(k)],
        )
        return self.as_lists(copurchase_neighbours, content_neighbours)

    def as_lists(
        self, copurchase_neighbours: DataFrame, content_neighbours: DataFrame
    ) -> DataFrame:
        """Collect co-purchase and content neighbours into lists for every product that is a popular offer."""
        popular_offers = self.matrix.offers.selectExpr(
            CLUSTER_COLUMN, "offer AS name_clean"
        )
        products = (
            self._lines.select(*PRODUCT_KEYS)
            .distinct()
            .join(popular_offers, PRODUCT_KEYS)
        )
        return hybrid.neighbour_lists(
            products, copurchase_neighbours, content_neighbours
        )

    def _top_tail(self, top_cabinets_only: bool) -> DataFrame:
        stocked = self.stocked
        if top_cabinets_only:
            stocked = stocked.join(self.cabinets.where("is_top"), CABINET_KEYS, "semi")
        settings = self._settings
        return assortment.rank_top_and_bottom_products(
            stocked, settings.top_product_share, settings.n_slots
        )

    def _merge(self, top_cabinets_only: bool) -> tuple[DataFrame, DataFrame]:
        ranked_products, _ = run_in_parallel(
            self._spark,
            [lambda: self._top_tail(top_cabinets_only), lambda: self.matrix],
        )
        depth = self._settings.merge_depth
        query_offers = ranked_products.selectExpr(
            CLUSTER_COLUMN, "top_product AS offer", f"{depth} AS depth"
        ).distinct()
        neighbours = self.by_customers(depth, query_offers)
        return ranked_products, materialize(
            assortment.merge_similar_products(
                ranked_products, self.matrix.offers, neighbours
            )
        )

    def merged_top_products(self) -> DataFrame:
        """Return every cabinet's best sellers after merging similar products."""
        _, merged = self._merge(top_cabinets_only=False)
        return merged

    def plan(self, top_cabinets_only: bool = False) -> AssortmentPlan:
        """Select offers for all cabinets, or only for the top-revenue cabinets in each cluster.

        The neighbour search covers only products with a quota in at least one cabinet, and its depth is
        bounded by what each product's largest quota can require.
        """
        tasks = [lambda: self._merge(top_cabinets_only), lambda: self.content]
        (ranked_products, merged), content_index = run_in_parallel(self._spark, tasks)
        max_expansions = self._settings.patience
        query_products = (
            merged.where("quota >= 1")
            .groupBy(CLUSTER_COLUMN, F.col("top_product").alias("name_clean"))
            .agg(
                assortment.max_search_depth(F.max("quota"), max_expansions).alias(
                    "depth"
                )
            )
        )
        max_depth = query_products.agg(F.max("depth")).first()[0] or 1
        copurchase_neighbours, content_neighbours = run_in_parallel(
            self._spark,
            [
                lambda: self.by_customers(
                    max_depth, query_products.toDF(CLUSTER_COLUMN, "offer", "depth")
                ),
                lambda: content_index.nearest_products(max_depth, query_products),
            ],
        )
        neighbour_lists = hybrid.neighbour_lists(
            query_products.drop("depth"), copurchase_neighbours, content_neighbours
        )
        return AssortmentPlan(
            ranked_products,
            merged,
            assortment.fill_quotas(
                merged, neighbour_lists, self.stocked, max_expansions
            ),
        )


def _find_skipped_cabinets(
    ranked_cabinets: DataFrame,
    stocked: DataFrame,
    ranked_products: DataFrame,
    new_offers: DataFrame,
    min_offers: int,
) -> DataFrame:
    """Return the cabinets without recommendations, with the first failed eligibility check as the reason."""
    cabinets = (
        ranked_cabinets.join(
            stocked.groupBy(*CABINET_KEYS).agg(F.count("*").alias("n_products")),
            CABINET_KEYS,
            "left",
        )
        .join(
            ranked_products.select(*CABINET_KEYS, "quota_ok").distinct(),
            CABINET_KEYS,
            "left",
        )
        .join(
            new_offers.groupBy(*CABINET_KEYS).agg(F.count("*").alias("n_offers")),
            CABINET_KEYS,
            "left",
        )
        .fillna(0, ["n_products", "n_offers"])
    )
    reason = (
        F.when(~F.col("is_top"), "revenue too low")
        .when(
            F.col("n_products") < assortment.MIN_RECENT_PRODUCTS,
            "too few recent products",
        )
        .when(F.col("quota_ok").isNull(), "no recent best sellers with revenue")
        .when(~F.col("quota_ok"), "too many slots lost to rounding")
        .when(F.col("n_offers") < min_offers, "too few new offers")
    )
    return cabinets.select(*CABINET_KEYS, reason.alias("reason")).where(
        "reason IS NOT NULL"
    )


def load_prepared_purchases(
    spark: SparkSession, data: TableSource, settings=RecommendSettings()
) -> DataFrame:
    """Load cleaned purchases with only the required columns, materialized because many steps scan them."""
    purchases = filter_valid_purchases(
        load_prepared_transactions(
            spark, data, settings.start_date, settings.organizations
        )
    )
    keys = ["line_id", "order_id", "sold_at", "device_name", "barcode"]
    aliased_columns = [
        F.col(settings.product_column).alias("name_clean"),
        F.col(settings.customer_column).alias("customer_id"),
    ]
    return materialize(
        purchases.select(
            *keys,
            *aliased_columns,
            *ATTRIBUTE_COLUMNS,
            "price_euro",
            "total_count",
            "total_sum_euro",
        )
    )


def recommend(
    purchases: DataFrame,
    stop_words: DataFrame | None = None,
    settings: RecommendSettings = RecommendSettings(),
    cluster_map: DataFrame | None = None,
) -> Recommendations:
    """Build recommendations for the top-revenue cabinets, per cluster if ``cluster_map`` is given.

    All clusters are processed together. Cabinets missing from the map are excluded from training and reported
    as skipped.
    """
    if cluster_map is None:
        clustered_purchases = assign_single_cluster(purchases)
    else:
        cluster_map = materialize(cluster_map.select("device_name", CLUSTER_COLUMN))
        clustered_purchases = join_lookup(purchases, cluster_map, ["device_name"])
    recommender = Recommender(clustered_purchases, stop_words, settings)
    plan = recommender.plan(top_cabinets_only=True)
    new_offers = materialize(
        assortment.drop_stocked_bundles(plan.picks, recommender.stocked)
    )
    eligible_cabinets = new_offers.where(F.col("rec_rank") >= settings.min_offers)

    skipped = _find_skipped_cabinets(
        recommender.cabinets,
        recommender.stocked,
        plan.top_tail,
        new_offers,
        settings.min_offers,
    )
    recommendations = new_offers.join(eligible_cabinets, CABINET_KEYS, "semi")
    sparsity = offers.matrix_sparsity(
        recommender.matrix, per_cluster=cluster_map is not None
    )
    if cluster_map is None:
        return Recommendations(
            *[
                table.drop(CLUSTER_COLUMN)
                for table in (recommendations, plan.merged, skipped, sparsity)
            ]
        )
    cabinets = (
        purchases.select("device_name")
        .dropna()
        .distinct()
        .join(cluster_map, "device_name", "left")
    )
    unclustered = cabinets.where(F.col(CLUSTER_COLUMN).isNull()).withColumn(
        "reason", F.lit("no cluster")
    )
    return Recommendations(
        recommendations, plan.merged, skipped.unionByName(unclustered), sparsity
    )


def _publish(result: Recommendations, output_dir: str) -> Recommendations:
    """Publish the tables and read them back, so the result no longer depends on the run's intermediate tables."""
    return Recommendations(**publish_all(output_dir, **vars(result)))


def run(
    spark: SparkSession,
    data: TableSource,
    output_dir: str,
    settings: RecommendSettings = RecommendSettings(),
) -> Recommendations:
    """Recommend products and bundles, treating the whole fleet as a single cluster."""
    with short_lived_scratch(spark):
        purchases = load_prepared_purchases(spark, data, settings)
        stop_words = read_optional_table(spark, data, "stop_words")
        return _publish(recommend(purchases, stop_words, settings), output_dir)


def run_by_cluster(
    spark: SparkSession,
    data: TableSource,
    output_dir: str,
    settings: ClusteredSettings = ClusteredSettings(),
) -> Recommendations:
    """Cluster the cabinets, then recommend products and bundles within each cluster."""
    with short_lived_scratch(spark):
        purchases = load_prepared_purchases(spark, data, settings)
        stop_words = read_optional_table(spark, data, "stop_words")
        cluster_map = cluster_cabinets(purchases, output_dir, settings)
        return _publish(
            recommend(purchases, stop_words, settings, cluster_map), output_dir
        )

"""Customer recommendation job: recommend offers to each known customer from their purchased products' neighbours."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlake.operators import hybrid
from demandlake.operators.breadth import split_by_customer_size
from demandlake.operators.copurchase import MAX_BASKET
from demandlake.operators.joins import join_lookup, repartition_across_cores
from demandlake.operators.offers import offer_products
from demandlake.operators.prepare import START_DATE
from demandlake.operators.purchases import assign_single_cluster, filter_named_products
from demandlake.plans.recommend import (
    Recommender,
    RecommendSettings,
    load_prepared_purchases,
)
from demandlake.scratch import materialize, short_lived_scratch
from demandlake.sources.sinks import publish_all
from demandlake.sources.tables import TableSource, read_optional_table

# Target number of customer-product rows per task, so that each task can sort its candidates in memory.
PURCHASED_PRODUCTS_PER_TASK = 100_000

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "name_clean"]


@dataclass(frozen=True)
class CustomerSettings:
    n_recommendations: int = 10
    start_date: date = START_DATE
    organizations: Sequence[str] | None = None

    def __post_init__(self):
        if self.n_recommendations < 1:
            raise ValueError("the number of recommendations must be at least 1")


def _aggregate_votes(candidates: DataFrame) -> DataFrame:
    best_source = F.expr(
        "min(struct(neighbour_rank AS best_rank, name_clean AS because_of))"
    )
    return (
        candidates.groupBy("customer_id", F.col("neighbour").alias("offer"))
        .agg(F.count("*").alias("votes"), best_source.alias("best"))
        .select("customer_id", "offer", "votes", "best.*")
    )


def _score_offers_with_arrays(purchased: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Score offers by grouping each customer's products before exploding neighbours, to avoid shuffling candidates."""
    spark = purchased.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(purchased.count() / PURCHASED_PRODUCTS_PER_TASK),
    )
    neighbour_struct = F.struct(
        "neighbour", "neighbour_rank", offer_products("neighbour").alias("parts")
    )
    neighbour_lists = materialize(
        neighbours.groupBy("name_clean").agg(
            F.collect_list(neighbour_struct).alias("entries")
        )
    )

    def is_unpurchased(name: Column) -> Column:
        return ~F.array_contains("products", name)

    def build_candidates(product: Column) -> Column:
        unpurchased = F.filter(
            product["entries"],
            lambda x: is_unpurchased(x["neighbour"])
            & F.exists(x["parts"], is_unpurchased),
        )
        return F.transform(
            unpurchased,
            lambda x: x.dropFields("parts").withField(
                "name_clean", product["name_clean"]
            ),
        )

    # A broadcast join preserves the partitioning by customer, in which case Spark skips the second shuffle.
    with_neighbours = join_lookup(
        purchased.repartition(n_partitions, "customer_id"),
        neighbour_lists,
        ["name_clean"],
        "left",
        "customer_id",
    )
    source_product = F.when(F.isnotnull("entries"), F.struct("name_clean", "entries"))
    return _aggregate_votes(
        with_neighbours.repartition(n_partitions, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.collect_list("name_clean").alias("products"),
            F.collect_list(source_product).alias("proposing"),
        )
        .select(
            "customer_id",
            F.inline(F.flatten(F.transform("proposing", build_candidates))),
        )
    )


def _score_offers_with_joins(purchased: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Score offers with joins, shuffling by customer and product or offer to avoid skew from very large customers."""
    return (
        _aggregate_votes(
            join_lookup(
                repartition_across_cores(purchased, *_CUSTOMER_PRODUCT_KEYS),
                neighbours,
                ["name_clean"],
                salt_by="customer_id",
            )
        )
        .join(
            purchased.withColumnRenamed("name_clean", "offer"),
            ["customer_id", "offer"],
            "anti",
        )
        .withColumn("name_clean", F.explode(offer_products("offer")))
        .join(purchased, _CUSTOMER_PRODUCT_KEYS, "anti")
        .drop("name_clean")
        .distinct()
    )


def recommend_to_customers(
    lines: DataFrame,
    neighbours: DataFrame,
    n_recommendations: int = 10,
    max_basket: int = MAX_BASKET,
) -> DataFrame:
    """Return each customer's top offers among their products' ``neighbours`` that contain an unpurchased product.

    Offers are ranked by ``votes`` (the number of purchased products that list them), then by ``best_rank`` (their best
    rank in those lists), then by name. ``because_of`` is the product that gave the best rank. Customers with more than
    ``max_basket`` products are distributed across tasks, which affects performance but not the result.
    """

    def select_top_offers(offers: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("customer_id").orderBy(
            F.desc("votes"), "best_rank", "offer"
        )
        ranked = offers.withColumn("rec_rank", F.row_number().over(rank_window)).where(
            F.col("rec_rank") <= n_recommendations
        )
        return ranked.select(
            "customer_id", "rec_rank", "offer", "votes", "best_rank", "because_of"
        )

    small_baskets, large_baskets = split_by_customer_size(
        materialize(lines.select(*_CUSTOMER_PRODUCT_KEYS).distinct()), max_basket
    )
    recommendations = select_top_offers(
        _score_offers_with_arrays(small_baskets, neighbours)
    )
    return (
        recommendations
        if large_baskets is None
        else recommendations.union(
            select_top_offers(_score_offers_with_joins(large_baskets, neighbours))
        )
    )


def run(
    spark: SparkSession,
    data: TableSource,
    output_dir: str,
    settings: CustomerSettings = CustomerSettings(),
) -> DataFrame:
    """Recommend products and bundles to every known customer, and publish them as ``customer_recommendations``."""
    with short_lived_scratch(spark):
        purchases = load_prepared_purchases(
            spark, data, RecommendSettings(settings.start_date, settings.organizations)
        )
        recommender = Recommender(
            assign_single_cluster(purchases),
            read_optional_table(spark, data, "stop_words"),
        )
        neighbours = materialize(
            hybrid.hybrid_neighbours(recommender.neighbour_lists(hybrid.LIST_LENGTH))
        )
        recommendations = recommend_to_customers(
            filter_named_products(purchases), neighbours, settings.n_recommendations
        )
        return publish_all(output_dir, customer_recommendations=recommendations)[
            "customer_recommendations"
        ]

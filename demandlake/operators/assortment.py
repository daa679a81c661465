"""Recommend products to add to and remove from each cabinet, based on its recent sales.

Order lines are first aggregated per cabinet and product, so group sizes scale with the assortment, not sales volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.functions.calendar import elapsed_days
from demandlake.functions.exact import (
    divide_half_even,
    cents_to_euros,
    floor_share,
    total_cents,
)
from demandlake.functions.nulls import all_not_null
from demandlake.operators.hybrid import blend_neighbours
from demandlake.operators.joins import join_lookup, repartition_across_cores
from demandlake.operators.offers import offer_products
from demandlake.operators.purchases import CLUSTER_COLUMN
from demandlake.scratch import materialize

RECENT_SHARE = 0.30
TOP_PRODUCT_SHARE = 0.35
MIN_RECENT_PRODUCTS = 5
N_SLOTS = 10

# Maximum number of slots a cabinet may lose to rounding before its quotas are invalid.
ROUNDING_ALLOWANCE = 3

# A search starts with SEARCH_STEP candidates per slot and is widened by the same amount up to PATIENCE times.
SEARCH_STEP = 2
PATIENCE = 5

CABINET_KEYS = [CLUSTER_COLUMN, "device_name"]
TOP_PRODUCT_KEYS = [CLUSTER_COLUMN, "top_product"]


def get_recent_assortment(
    lines_df: DataFrame, share: float = RECENT_SHARE
) -> DataFrame:
    """Return line count and revenue per cabinet and product over the last ``share`` of the cabinet's active period."""
    valid_df = lines_df.where(all_not_null("device_name", "sold_at"))
    recent_days = floor_share(
        elapsed_days(F.min("sold_at"), F.max("sold_at")), share
    ).cast("int")
    window_start = F.max("sold_at") - F.make_dt_interval(recent_days)
    window_starts_df = materialize(
        valid_df.groupBy("device_name").agg(window_start.alias("window_start"))
    )
    return (
        join_lookup(valid_df, window_starts_df, ["device_name"])
        .where("sold_at >= window_start")
        .groupBy(*CABINET_KEYS, "name_clean", "window_start")
        .agg(F.count("*").alias("n_lines"), total_cents().alias("cents"))
        .withColumn("revenue", cents_to_euros("cents"))
    )


def rank_top_and_bottom_products(
    assortment_df: DataFrame, share: float = TOP_PRODUCT_SHARE, n_slots: int = N_SLOTS
) -> DataFrame:
    """Return each cabinet's top and bottom ``share`` of products by revenue, paired by ``product_rank``.

    Each top product gets a ``quota`` of the ``n_slots`` recommendations in proportion to its revenue. Cabinets
    with too few products, or whose top products earned no revenue, are excluded.
    """
    cabinet_window = Window.partitionBy(*CABINET_KEYS)
    ranked_df = assortment_df.withColumns(
        {
            "from_top": F.row_number().over(
                cabinet_window.orderBy(F.desc("cents"), "name_clean")
            ),
            "from_bottom": F.row_number().over(
                cabinet_window.orderBy("cents", "name_clean")
            ),
            "n_products": F.count("*").over(cabinet_window),
        }
    )
    return (
        ranked_df.where(F.col("n_products") >= MIN_RECENT_PRODUCTS)
        .withColumn("product_rank", F.explode(F.array("from_top", "from_bottom")))
        .where(F.col("product_rank") <= floor_share(F.col("n_products"), share))
        .groupBy(*CABINET_KEYS, "product_rank")
        .agg(
            F.expr("max(if(from_top = product_rank, name_clean, NULL))").alias(
                "top_product"
            ),
            F.expr("max(if(from_top = product_rank, cents, NULL))").alias("cents"),
            F.expr("max(if(from_bottom = product_rank, name_clean, NULL))").alias(
                "tail_product"
            ),
        )
        .withColumn("top_cents", F.sum("cents").over(cabinet_window))
        .where("top_cents > 0")
        .withColumn(
            "quota",
            divide_half_even(F.col("cents") * n_slots, F.col("top_cents")).cast("int"),
        )
        .select(
            *CABINET_KEYS,
            "product_rank",
            "top_product",
            cents_to_euros("cents").alias("revenue"),
            (F.col("cents") / F.col("top_cents")).alias("weight"),
            "quota",
            "tail_product",
            (F.sum("quota").over(cabinet_window) >= n_slots - ROUNDING_ALLOWANCE).alias(
                "quota_ok"
            ),
        )
    )


def _merge_similar_step(remaining: Column, visited: Column) -> Column:
    """Fold step, in rank order: if ``visited`` remains, remove its similar products and add their quotas to its own."""

    def is_similar(product: Column) -> Column:
        return F.array_contains(visited["similar"], product["top_product"])

    similar_quota = F.aggregate(
        F.filter(remaining, is_similar),
        F.lit(0),
        lambda acc, product: acc + product["quota"],
    )

    def update_quota(product: Column) -> Column:
        extra_quota = F.when(
            product["top_product"] == visited["top_product"], similar_quota
        ).otherwise(0)
        return product.withField("quota", product["quota"] + extra_quota)

    merged = F.transform(
        F.filter(remaining, lambda product: ~is_similar(product)), update_quota
    )
    return F.when(
        F.array_contains(remaining["top_product"], visited["top_product"]), merged
    ).otherwise(remaining)


def merge_similar_products(
    ranked_df: DataFrame, popular_df: DataFrame, similar_df: DataFrame
) -> DataFrame:
    """Merge the quotas of a cabinet's top products that would produce the same recommendations.

    Only offers in ``popular_df`` are considered. ``similar_df`` holds each offer's few nearest neighbours. Each
    remaining product is paired with a ``product_to_remove``, matching the best seller with the worst.
    """
    valid_df = ranked_df.where("quota_ok")
    neighbours_df = similar_df.groupBy(
        CLUSTER_COLUMN, F.col("offer").alias("top_product")
    ).agg(F.collect_list("neighbour").alias("similar"))
    entry = F.struct(
        "product_rank",
        "top_product",
        "quota",
        F.coalesce("similar", F.array()).alias("similar"),
    )
    merged_df = (
        valid_df.join(
            popular_df.withColumnRenamed("offer", "top_product"),
            TOP_PRODUCT_KEYS,
            "semi",
        )
        .join(neighbours_df, TOP_PRODUCT_KEYS, "left")
        .groupBy(*CABINET_KEYS)
        .agg(F.sort_array(F.collect_list(entry)).alias("products"))
        .select(
            *CABINET_KEYS,
            F.posexplode(F.aggregate("products", "products", _merge_similar_step)),
        )
        .select(
            *CABINET_KEYS,
            (F.col("pos") + 1).alias("survivor_rank"),
            "col.top_product",
            "col.quota",
        )
    )
    tail_df = valid_df.selectExpr(
        *CABINET_KEYS,
        "product_rank AS survivor_rank",
        "tail_product AS product_to_remove",
    )
    return merged_df.join(tail_df, [*CABINET_KEYS, "survivor_rank"])


def max_search_depth(quota: Column, max_expansions: int = PATIENCE) -> Column:
    """Return the maximum number of neighbours of each kind that ``fill_quotas`` may need for a quota."""
    return (quota * SEARCH_STEP * (max_expansions + 1)).cast("int")


def _apply_search_step(state: Column, search: Column) -> Column:
    """Fold step: accept a product's first search that has at least ``quota`` offers not yet selected for the cabinet."""
    selected = state["picks"]["offer"]
    offers = search["offers"]
    quota = search["quota"]
    is_pending = search["survivor_rank"] != state["served"]
    new_picks = F.transform(
        F.array_except(F.slice(offers, 1, quota), selected),
        lambda offer: F.struct(
            offer.alias("offer"),
            search["top_product"].alias("top_product"),
            search["search_size"].alias("search_size"),
        ),
    )
    next_state = F.struct(
        F.concat(state["picks"], new_picks).alias("picks"),
        search["survivor_rank"].alias("served"),
    )
    return F.when(
        is_pending & (F.size(F.array_except(offers, selected)) >= quota), next_state
    ).otherwise(state)


def fill_quotas(
    merged_df: DataFrame,
    neighbours_df: DataFrame,
    assortment_df: DataFrame,
    max_expansions: int = PATIENCE,
) -> DataFrame:
    """Fill each remaining top product's slots with blended neighbours that its cabinet doesn't stock.

    Joins precompute the candidates for every search size. An ordered fold over each cabinet's few searches
    then decides which to use, since each depends on the offers selected for earlier products.
    """
    quota = F.col("quota")
    search_sizes = F.sequence(
        quota * SEARCH_STEP,
        max_search_depth(quota, max_expansions),
        quota * SEARCH_STEP,
    )
    search_cols = ["survivor_rank", "search_size", "top_product", "quota"]
    stocked_df = assortment_df.select("device_name", F.col("name_clean").alias("offer"))
    neighbours_df = materialize(
        neighbours_df.withColumnRenamed("name_clean", "top_product")
    )
    searches_df = (
        join_lookup(
            repartition_across_cores(merged_df.where(quota >= 1), "device_name"),
            neighbours_df,
            TOP_PRODUCT_KEYS,
        )
        .withColumn("search_size", F.explode(search_sizes))
        .select(
            *CABINET_KEYS,
            *search_cols,
            F.posexplode(blend_neighbours(F.col("search_size"))["neighbour"]).alias(
                "pos", "offer"
            ),
        )
        .join(stocked_df, ["device_name", "offer"], "anti")
        .groupBy(*CABINET_KEYS, *search_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "offer")))["offer"].alias(
                "offers"
            )
        )
        .groupBy(*CABINET_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct(*search_cols, "offers"))).alias(
                "searches"
            )
        )
    )
    empty_picks = F.array().cast(
        "array<struct<offer: string, top_product: string, search_size: int>>"
    )
    state = F.aggregate(
        "searches",
        F.struct(empty_picks.alias("picks"), F.lit(0).alias("served")),
        _apply_search_step,
    )
    return searches_df.select(*CABINET_KEYS, F.posexplode(state["picks"])).select(
        *CABINET_KEYS, (F.col("pos") + 1).alias("pick_rank"), "col.*"
    )


def drop_stocked_bundles(picks_df: DataFrame, assortment_df: DataFrame) -> DataFrame:
    """Keep offers with at least one product the cabinet doesn't stock, and renumber them as ``rec_rank``."""
    exploded_df = picks_df.withColumn("name_clean", F.explode(offer_products("offer")))
    rank_window = Window.partitionBy(*CABINET_KEYS).orderBy("pick_rank")
    return (
        exploded_df.join(assortment_df, ["device_name", "name_clean"], "anti")
        .select(*CABINET_KEYS, "pick_rank", "offer")
        .distinct()
        .select(
            *CABINET_KEYS, F.row_number().over(rank_window).alias("rec_rank"), "offer"
        )
    )

"""Hybrid recommendations that blend a product's co-purchase and content-based neighbours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.operators.offers import offer_products
from demandlake.operators.purchases import CLUSTER_COLUMN, PRODUCT_KEYS

# Each source's share of the slots that remain after taking the neighbours common to both lists.
ITEM_SHARE = 0.6
CONTENT_SHARE = 0.4

LIST_LENGTH = 10


def _collect_neighbour_list(neighbours: DataFrame, output_col: str) -> DataFrame:
    ranked = F.sort_array(F.collect_list(F.struct("neighbour_rank", "neighbour")))
    return neighbours.groupBy(*PRODUCT_KEYS).agg(ranked["neighbour"].alias(output_col))


def neighbour_lists(
    products: DataFrame, item_neighbours: DataFrame, content_neighbours: DataFrame
) -> DataFrame:
    """Add ``item_list`` and ``content_list`` to each product from the two top-k tables, ordered by rank."""
    item_lists = _collect_neighbour_list(
        item_neighbours.withColumnRenamed("offer", "name_clean"), "item_list"
    )
    lists_df = products.join(item_lists, PRODUCT_KEYS, "left").join(
        _collect_neighbour_list(content_neighbours, "content_list"),
        PRODUCT_KEYS,
        "left",
    )
    return lists_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("item_list", "content_list")}
    )


def blend_neighbours(k: Column) -> Column:
    """Blend the top ``k`` of each list into an array of up to ``k`` (``neighbour``, ``source``) structs.

    Neighbours common to both lists rank first. Slots that one list can't fill are not backfilled from the other.
    """
    top_item = F.slice("item_list", 1, k)
    top_content = F.slice("content_list", 1, k)
    common = F.array_intersect(top_item, top_content)

    def take_top_exclusive(neighbours: Column, share: float) -> Column:
        return F.slice(
            F.array_except(neighbours, common),
            1,
            F.rint((k - F.size(common)) * share).cast("int"),
        )

    def tag_source(neighbours: Column, source: str) -> Column:
        return F.transform(
            neighbours,
            lambda x: F.struct(x.alias("neighbour"), F.lit(source).alias("source")),
        )

    return F.concat(
        tag_source(common, "both"),
        tag_source(take_top_exclusive(top_item, ITEM_SHARE), "item"),
        tag_source(take_top_exclusive(top_content, CONTENT_SHARE), "content"),
    )


def hybrid_neighbours(lists_df: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Explode ``neighbour_lists`` output into one row per product and blended neighbour."""
    return lists_df.select(
        *PRODUCT_KEYS, F.posexplode(blend_neighbours(F.lit(k)))
    ).select(
        *PRODUCT_KEYS,
        "col.neighbour",
        (F.col("pos") + 1).alias("neighbour_rank"),
        "col.source"
    )


def compute_list_diversity(lists_df: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Count the distinct offers, and the products they contain, in each strategy's top-``k`` lists per cluster."""
    strategies = {
        "collaborative": F.slice("item_list", 1, k),
        "content": F.slice("content_list", 1, k),
        "hybrid": blend_neighbours(F.lit(k))["neighbour"],
    }
    return (
        lists_df.withColumns(strategies)
        .unpivot(CLUSTER_COLUMN, list(strategies), "strategy", "offers")
        .withColumn("offer", F.explode("offers"))
        .withColumn("product", F.explode(offer_products("offer")))
        .groupBy(CLUSTER_COLUMN, "strategy")
        .agg(
            F.count_distinct("offer").alias("n_offers"),
            F.count_distinct("product").alias("n_products"),
        )
    )

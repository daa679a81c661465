"""Item-to-item similarity between offers, based on co-purchases.

Pair generation is quadratic in a customer's basket size, and a single staff card can cover most of the
catalogue. All pairs are therefore generated only for *narrow* customers, with at most ``max_basket`` offers.
The overlap from the remaining *wide* customers is counted exactly, but only for pairs that can enter the top k.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.operators.joins import join_lookup, repartition_across_cores
from demandlake.operators.offers import CUSTOMER_KEYS, OFFER_KEYS, OfferMatrix
from demandlake.scratch import materialize

MAX_BASKET = 256

# Approximate limit on the join fan-out per row when counting shared customers.
CUSTOMERS_PER_SLICE = 1000

# Wide customers' cells are bucketed into bands for joining. Sizes within a band differ by less than this factor.
BAND_RATIO = 1.2

PAIR_COLUMNS = ["a", "size_a", "b", "size_b"]

# Maps the shared customer count and the two offer sizes to a score. It must increase with the shared count and
# decrease with the sizes.
SimilarityMeasure = Callable[[Column, Column, Column], Column]


def jaccard(shared: Column, size_a: Column, size_b: Column) -> Column:
    return shared / (size_a + size_b - shared)


def cosine(shared: Column, size_a: Column, size_b: Column) -> Column:
    """Return cosine similarity rounded to 9 decimals, so floating-point error in the square root can't break ties."""
    return F.rint(shared / F.sqrt(size_a.cast("double") * size_b) * 1e9) / 1e9


def _score(measure: SimilarityMeasure, shared: Column) -> Column:
    return measure(shared, F.col("size_a"), F.col("size_b"))


def _rename_for_side(cells: DataFrame, side: str) -> DataFrame:
    """Rename the cell columns for one side of a pair."""
    column_mapping = {
        "offer_id": side,
        "n_customers": f"size_{side}",
        "wider": f"wider_{side}",
    }
    return cells.withColumnsRenamed(column_mapping)


def split_by_basket_size(
    cells: DataFrame, max_basket: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split cells into those of narrow customers and those of wide customers (``None`` if there are none).

    Wide cells get a ``wider`` column: the customer's rank among the offer's customers by descending basket size.
    The overlap of two offers is at most the ``wider`` value of their shared customer with the smallest basket.
    """
    basket_sizes = cells.groupBy(*CUSTOMER_KEYS).agg(F.count("*").alias("breadth"))
    wide_customers = basket_sizes.where(F.col("breadth") > max_basket)
    if wide_customers.isEmpty():
        return cells, None
    wide_customers = materialize(wide_customers)
    rank_window = Window.partitionBy("offer_id").orderBy(
        F.desc("breadth"), "customer_id"
    )
    wide = join_lookup(cells, wide_customers, CUSTOMER_KEYS).withColumn(
        "wider", F.row_number().over(rank_window)
    )
    return join_lookup(cells, wide_customers, CUSTOMER_KEYS, "anti"), materialize(
        wide.drop("breadth")
    )


def _count_narrow_pairs(cells: DataFrame) -> DataFrame:
    """Count the narrow customers ``shared`` by each offer with a non-null ``depth`` and each co-purchased offer.

    ``n_wide`` is an offer's number of wide customers, so ``n_unseen`` is an upper bound on a pair's uncounted overlap.
    """
    basket = F.collect_list(F.struct("offer_id", "n_customers", "depth", "n_wide"))
    return (
        repartition_across_cores(cells, *CUSTOMER_KEYS)
        .groupBy(*CUSTOMER_KEYS)
        .agg(basket.alias("basket"))
        .select("basket", F.inline("basket").alias("a", "size_a", "depth", "n_wide_a"))
        .where("depth IS NOT NULL")
        .select(
            "a",
            "size_a",
            "depth",
            "n_wide_a",
            F.inline("basket").alias("b", "size_b", "depth_b", "n_wide_b"),
        )
        .where("a != b")
        .groupBy(
            *PAIR_COLUMNS, "depth", F.least("n_wide_a", "n_wide_b").alias("n_unseen")
        )
        .agg(F.count("*").alias("shared"))
    )


def _prune_candidate_pairs(
    pairs: DataFrame, measure: SimilarityMeasure, max_depth: int
) -> DataFrame:
    """Keep the ``_count_narrow_pairs`` rows that are in an offer's top k or could enter it through wide customers.

    Wide customers can only raise scores, so every other pair is outranked by k others whatever its final count.
    """
    window = (
        Window.partitionBy("a")
        .orderBy(F.desc("least"), "b")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    upper_bound = _score(measure, F.col("shared") + F.col("n_unseen"))
    return (
        pairs.withColumn("least", _score(measure, F.col("shared")))
        .withColumns(
            {
                "place": F.row_number().over(window),
                "floor": F.nth_value("least", max_depth).over(window),
            }
        )
        .where(
            (F.col("place") <= max_depth)
            | (F.col("n_unseen") > 0) & (upper_bound >= F.col("floor"))
        )
        .select(*PAIR_COLUMNS, "depth", "shared")
    )


def add_shared_customer_counts(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Increment each materialized pair's ``shared`` count by its number of common customers in ``cells``.

    The lookup starts from the smaller offer's customers. Large offers are split into customer slices, with their
    pairs replicated per slice. Each row then has a similar fan-out, so salting skewed keys also balances the output.
    """
    cells = materialize(cells)

    def count_slices(n_customers: Column) -> Column:
        return F.ceil(n_customers / CUSTOMERS_PER_SLICE)

    a_is_smaller = F.col("size_a") <= F.col("size_b")
    sliced_pairs = pairs.withColumns(
        {
            "smaller": F.when(a_is_smaller, F.col("a")).otherwise(F.col("b")),
            "larger": F.when(a_is_smaller, F.col("b")).otherwise(F.col("a")),
        }
    ).withColumn(
        "slice",
        F.explode(F.sequence(F.lit(0), count_slices(F.least("size_a", "size_b")) - 1)),
    )
    slice_id = F.pmod(
        F.xxhash64("customer_id"), count_slices(F.col("n_customers"))
    ).alias("slice")
    sliced_cells = cells.select(
        F.col("offer_id").alias("smaller"), slice_id, "customer_id"
    )
    shared_customers = join_lookup(
        sliced_pairs, sliced_cells, ["smaller", "slice"], salt_by="larger"
    ).join(
        cells.select(F.col("offer_id").alias("larger"), "customer_id"),
        ["larger", "customer_id"],
    )
    increments = shared_customers.withColumn("shared", F.lit(1)).select(*pairs.columns)
    passthrough_columns = pairs.drop(*PAIR_COLUMNS, "shared").columns
    return (
        pairs.union(increments)
        .groupBy(*PAIR_COLUMNS, *passthrough_columns)
        .agg(F.sum("shared").alias("shared"))
    )


def _meet_in_bands(
    probes: DataFrame, candidates: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Join probes to candidates by customer, skipping bands whose score upper bound is below the probe's ``floor``.

    A customer has few bands regardless of basket size, and pairs in skipped bands are never generated.
    """
    band = F.struct(
        *[
            F.floor(F.log(BAND_RATIO, name)).alias(name)
            for name in ("size_b", "wider_b")
        ]
    )
    candidates = candidates.withColumn("band", band)
    bands = candidates.groupBy(*CUSTOMER_KEYS, "band").agg(
        F.min("size_b").alias("least"), F.max("wider_b").alias("most")
    )
    max_shared = F.least("wider_a", "most")
    can_meet_threshold = measure(
        max_shared, F.col("size_a"), F.greatest("least", max_shared)
    ) >= F.col("floor")
    band_probes = join_lookup(probes, bands, CUSTOMER_KEYS, salt_by="a").where(
        can_meet_threshold
    )
    return join_lookup(
        repartition_across_cores(band_probes, "a"),
        candidates,
        [*CUSTOMER_KEYS, "band"],
        salt_by="a",
        costly=True,
    )


def _generate_wide_candidates(
    probes: DataFrame, candidates: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Generate pairs that share a wide customer and could meet the probe's ``floor``, with ``shared`` set to 0."""
    upper_bound = measure(F.col("wider"), F.col("n_customers"), F.col("wider"))
    viable_probes = _rename_for_side(probes.where(upper_bound >= F.col("floor")), "a")
    candidates = _rename_for_side(
        candidates.select(*CUSTOMER_KEYS, "offer_id", "n_customers", "wider"), "b"
    )
    return (
        _meet_in_bands(viable_probes, candidates, measure)
        .where("a != b")
        .where(_score(measure, F.least("wider_a", "wider_b")) >= F.col("floor"))
        .select(*PAIR_COLUMNS, "depth", F.lit(0).alias("shared"))
        .distinct()
    )


def _select_smallest_offers(offers: DataFrame, within: list[str], n: int) -> DataFrame:
    rank_window = Window.partitionBy(*within).orderBy("n_customers", "offer_id")
    return offers.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= n
    )


def _select_top_neighbours(
    pairs: DataFrame, measure: SimilarityMeasure, max_depth: int
) -> DataFrame:
    # The constant max_depth filter lets Spark apply the per-offer limit before the shuffle.
    rank_window = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    return (
        pairs.withColumn("similarity", _score(measure, F.col("shared")))
        .withColumn("neighbour_rank", F.row_number().over(rank_window))
        .where(
            (F.col("neighbour_rank") <= max_depth)
            & (F.col("neighbour_rank") <= F.col("depth"))
        )
    )


def _count_pairs_with_wide_customers(
    narrow_pairs: DataFrame, wide: DataFrame, measure: SimilarityMeasure, max_depth: int
):
    """Return exact counts for a superset of the top ``depth`` pairs of each offer with a non-null ``depth``.

    Among candidates that share the same customers with an offer, smaller ones score higher. A pair with no shared
    narrow customer therefore matters in only two cases. With one shared wide customer, the candidate must be among
    that customer's smallest offers. With several, it must be among the smallest offers with its exact set of
    wide customers, and the pair must still be able to enter the current top k.
    """
    probes = wide.where("depth IS NOT NULL")
    smallest_offers = _rename_for_side(
        _select_smallest_offers(wide, CUSTOMER_KEYS, max_depth + 1).drop("depth"), "b"
    )
    single_overlap = (
        join_lookup(
            repartition_across_cores(_rename_for_side(probes, "a"), "a"),
            smallest_offers,
            CUSTOMER_KEYS,
        )
        .where("a != b AND place <= depth + 1")
        .select(*PAIR_COLUMNS, "depth", F.lit(0).alias("shared"))
    )
    candidates = (
        narrow_pairs.union(single_overlap)
        .groupBy(*PAIR_COLUMNS, "depth")
        .agg(F.sum("shared").alias("shared"))
    )
    counted = materialize(add_shared_customer_counts(materialize(candidates), wide))

    kth_neighbours = _select_top_neighbours(counted, measure, max_depth).where(
        "neighbour_rank = depth"
    )
    thresholds = materialize(
        kth_neighbours.selectExpr("a AS offer_id", "similarity AS floor")
    )
    customer_set_hash = F.struct(
        [F.bit_xor(F.xxhash64(F.lit(seed), *CUSTOMER_KEYS)) for seed in range(2)]
    )
    fingerprints = wide.groupBy("offer_id", "n_customers").agg(
        customer_set_hash.alias("customer_set")
    )
    smallest_per_set = _select_smallest_offers(
        fingerprints, ["customer_set"], max_depth + 1
    )
    multi_overlap = _generate_wide_candidates(
        probes.where("wider > 1")
        .join(thresholds, "offer_id", "left")
        .fillna(0.0, ["floor"]),
        materialize(wide.where("wider > 1").join(smallest_per_set, "offer_id", "semi")),
        measure,
    )
    return counted.union(
        add_shared_customer_counts(
            materialize(multi_overlap.join(counted, ["a", "b"], "anti")), wide
        )
    )


def join_offer_names(pairs: DataFrame, offers: DataFrame) -> DataFrame:
    named_pairs = join_lookup(
        pairs,
        offers.select(*OFFER_KEYS, F.col("offer_id").alias("a")),
        ["a"],
        costly=True,
    )
    return join_lookup(
        named_pairs, offers.selectExpr("offer AS neighbour", "offer_id AS b"), ["b"]
    )


def nearest_offers(
    matrix: OfferMatrix,
    depth: int = 10,
    measure: SimilarityMeasure = jaccard,
    wanted: DataFrame | None = None,
    max_basket: int = MAX_BASKET,
) -> DataFrame:
    """Return each offer's exact top ``depth`` neighbours among offers sharing a customer, breaking ties by name.

    ``wanted`` restricts which offers are queried: one row per cluster and offer, each with its own ``depth``,
    which must not exceed the ``depth`` argument. ``max_basket`` affects performance only, not results.
    """
    if wanted is None:
        cells = matrix.cells.withColumn("depth", F.lit(depth))
    else:
        depths = matrix.offers.join(wanted, OFFER_KEYS).select("offer_id", "depth")
        cells = join_lookup(matrix.cells, depths, ["offer_id"], "left")
    narrow, wide = split_by_basket_size(cells, max_basket)
    if wide is None:
        pairs = _count_narrow_pairs(narrow.withColumn("n_wide", F.lit(0)))
    else:
        wide_counts = wide.groupBy("offer_id").agg(F.count("*").alias("n_wide"))
        pairs = _count_narrow_pairs(
            join_lookup(narrow, wide_counts, ["offer_id"], "left").fillna(0, ["n_wide"])
        )
        pairs = _count_pairs_with_wide_customers(
            _prune_candidate_pairs(pairs, measure, max(depth, 1)), wide, measure, depth
        )
    named_pairs = join_offer_names(
        _select_top_neighbours(pairs, measure, depth), matrix.offers
    )
    return named_pairs.select(*OFFER_KEYS, "neighbour", "similarity", "neighbour_rank")


def cosine_neighbours(
    matrix: OfferMatrix, depth: int = 10, max_basket: int = MAX_BASKET
) -> DataFrame:
    """Return the nearest offers by cosine ``distance``, assigning tied neighbours their average rank."""
    tie_window = Window.partitionBy(*OFFER_KEYS, "similarity")
    return nearest_offers(matrix, depth, cosine, max_basket=max_basket).select(
        *OFFER_KEYS,
        "neighbour",
        F.round(1 - F.col("similarity"), 9).alias("distance"),
        F.avg("neighbour_rank").over(tie_window).alias("neighbour_rank"),
    )

"""Find offers with similar customer sets using MinHash LSH, avoiding a self-join of each customer's purchases.

Under a random permutation of all customers, the probability that two offers have the same first (min-hash) customer
equals their Jaccard similarity. An offer's signature holds its min-hash for each of a few hundred permutations, grouped
into small *bands*. Offers that match on a whole band share a bucket, and only those candidates are compared exactly.

Staff cards that have bought most of the catalogue would fill buckets with unrelated offers. A similar pair shares many
customers, so it doesn't depend on the buckets formed only by those with the largest baskets. These buckets are
skipped, and the number of bands is increased to maintain the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.functions.matrices import as_list_array
from demandlake.operators.copurchase import (
    MAX_BASKET,
    PAIR_COLUMNS,
    add_shared_customer_counts,
    jaccard,
    split_by_basket_size,
    join_offer_names,
)
from demandlake.operators.joins import (
    TILE_KEYS,
    add_lookups,
    replicate_to_tiles,
    join_lookup,
    repartition_across_cores,
)
from demandlake.operators.offers import CUSTOMER_KEYS, OFFER_KEYS, OfferMatrix
from demandlake.scratch import materialize
from demandlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A pair skips buckets formed only by its largest-basket customers, up to this fraction of its minimum required overlap.
SKIPPED_SHARE = 2 / 3

# Large offers are hashed in slices of about this many customers.
SLICE_CUSTOMERS = 10_000

# Approximate number of cells hashed per chunk, sized to fit in the CPU cache.
CHUNK_CELLS = 12_000

# Tolerance on the number of matching min-hashes, in standard deviations below the mean. A pair at the similarity
# threshold falls below it about once in 30,000.
AGREEMENT_DEVIATIONS = 4

_XXH64_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)

_CELL_SCHEMA = "offer_id long, size long, customer long, wider long"
_SIGNATURE_SCHEMA = "offer_id long, size long, buckets array<struct<bucket: long, wider: long>>, minima array<int>"


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters. A pair at ``threshold`` is found with probability at least ``recall``, rising with similarity.

    Baskets with more than ``max_basket`` offers count as large. Buckets are joined in tiles of ``tile_offers`` offers
    per side.
    """

    threshold: float = 0.2
    recall: float = 0.99
    rows_per_band: int = 2
    seed: int = 0
    max_basket: int = MAX_BASKET
    tile_offers: int = 1000

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and min(self.rows_per_band, self.tile_offers) >= 1
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1, rows_per_band >= 1 and tile_offers >= 1"
            )

    @property
    def n_bands(self) -> int:
        collision_prob = self.threshold**self.rows_per_band * (
            1 - SKIPPED_SHARE**self.rows_per_band
        )
        return math.ceil(math.log(1 - self.recall) / math.log(1 - collision_prob))

    @property
    def least_agreement(self) -> float:
        """High-probability lower bound on the number of matching min-hashes for a pair at the threshold."""
        expected = self.n_bands * self.rows_per_band * self.threshold
        return expected - AGREEMENT_DEVIATIONS * math.sqrt(
            expected * (1 - self.threshold)
        )

    @property
    def quickly_counted(self) -> int:
        """Largest offer size for which counting shared customers is cheaper than comparing signatures."""
        return self.n_bands // 4

    def counts(self, wider: Column, size_a: Column, size_b: Column) -> Column:
        """Return whether a bucket is eligible for a pair of offers of these sizes.

        ``wider`` is the rank, by descending basket size, of the bucket's smallest-basket customer.
        """
        return wider > (size_a + size_b) * (
            SKIPPED_SHARE * self.threshold / (1 + self.threshold)
        )


def _hash_customers(customers: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Compute permutation sort keys: the XXH64 of each 32-bit ID in ``orders``, seeded with the customer hash."""
    prime1, prime2, prime3, _, prime5 = _XXH64_PRIMES
    hashes = (customers.view(np.uint64) + (prime5 + 4)) ^ orders * prime1
    hashes = (hashes << 23 | hashes >> 41) * prime2 + prime3
    for shift, prime in ((33, prime2), (29, prime3)):
        hashes ^= hashes >> shift
        hashes *= prime
    return (hashes ^ hashes >> 32).view(np.int64)


def _iter_minhash_positions(
    batches: Iterator[pa.RecordBatch], orders: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of rows, each with the min-hash index into its flattened ``customers`` per row and permutation."""
    for batch in batches:
        chunk_ids = batch["customers"].offsets.to_numpy()[:-1] // CHUNK_CELLS
        for start, end in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
        ):
            chunk = batch[start:end]
            customers = chunk["customers"].flatten().field("customer").to_numpy()
            sizes = chunk["customers"].value_lengths().to_numpy().astype(np.intp)
            offsets = np.cumsum(sizes) - sizes
            min_positions = []
            for permutation in orders[:, None]:
                hashes = _hash_customers(customers, permutation)
                matches = np.flatnonzero(
                    hashes == np.minimum.reduceat(hashes, offsets).repeat(sizes)
                )
                min_positions.append(matches[matches.searchsorted(offsets)])
            yield chunk, np.column_stack(min_positions)


def _select_minhash_cells(
    batches: Iterator[pa.RecordBatch], orders: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk, min_positions in _iter_minhash_positions(batches, orders):
        parent_indices = np.arange(len(chunk)).repeat(
            chunk["customers"].value_lengths().to_numpy()
        )
        columns = (
            chunk.select(["offer_id", "size"]).take(parent_indices).columns
            + chunk["customers"].flatten().flatten()
        )
        yield pa.record_batch(columns, ["offer_id", "size", "customer", "wider"]).take(
            np.unique(min_positions)
        )


def _compute_signature_batches(
    batches: Iterator[pa.RecordBatch], orders: np.ndarray, n_bands: int
) -> Iterator[pa.RecordBatch]:
    for chunk, min_positions in _iter_minhash_positions(batches, orders):
        customer, wider = (
            field.to_numpy()[min_positions]
            for field in chunk["customers"].flatten().flatten()
        )
        # Sum the customer hashes so that a band's bucket ID is independent of their order.
        bucket_ids = sum(customer.reshape(len(chunk), n_bands, -1).transpose(2, 0, 1))
        wider = np.maximum.reduce(
            list(wider.reshape(len(chunk), n_bands, -1).transpose(2, 0, 1))
        )
        sort_indices = bucket_ids.argsort(axis=1)
        bucket_ids, wider = (
            np.take_along_axis(values, sort_indices, axis=1)
            for values in (bucket_ids, wider)
        )
        is_first = np.diff(bucket_ids, prepend=~bucket_ids[:, :1]) != 0
        entries = pa.StructArray.from_arrays(
            [bucket_ids[is_first], wider[is_first]], ["bucket", "wider"]
        )
        buckets = pa.ListArray.from_arrays(
            np.append(0, is_first.sum(axis=1).cumsum()), entries
        )
        columns = [
            chunk["offer_id"],
            chunk["size"],
            buckets,
            as_list_array(_hash_customers(customer, orders).astype(np.int32)),
        ]
        yield pa.record_batch(columns, ["offer_id", "size", "buckets", "minima"])


def compute_signatures(cells: DataFrame, config: LshConfig) -> DataFrame:
    """Compute the ``size``, MinHash signature (``minima``) and LSH ``buckets`` of each ``offer_id``.

    Each bucket carries the ``wider`` rank of its smallest-basket customer. Bucket IDs depend on the min-hash customers
    and not on the band index, so small offers have few buckets. Only cells are shuffled, never bands. Large offers are
    first reduced to the customers that have the minimum hash in their slice for at least one permutation.
    """
    small_baskets, large_baskets = split_by_basket_size(cells, config.max_basket)
    ranked = small_baskets.withColumn("wider", F.col("n_customers"))
    ranked = (
        ranked if large_baskets is None else ranked.unionByName(large_baskets)
    ).select(
        F.col("offer_id").cast("long"),
        F.col("n_customers").cast("long").alias("size"),
        F.xxhash64(F.lit(config.seed), F.xxhash64(*CUSTOMER_KEYS)).alias("customer"),
        F.col("wider").cast("long"),
    )
    orders = (
        np.arange(config.n_bands * config.rows_per_band, dtype=np.uint64)
        + config.rows_per_band
    )

    def collect_customers(df: DataFrame, *keys: str) -> DataFrame:
        customers = F.collect_list(F.struct("customer", "wider")).alias("customers")
        return repartition_across_cores(df, *keys).groupBy(*keys, "size").agg(customers)

    is_large = F.col("size") > SLICE_CUSTOMERS
    sliced = ranked.where(is_large).withColumn(
        "slice", F.pmod("customer", F.ceil(F.col("size") / SLICE_CUSTOMERS))
    )
    slice_minima = collect_customers(sliced, "offer_id", "slice").mapInArrow(
        partial(_select_minhash_cells, orders=orders), _CELL_SCHEMA
    )
    offers = collect_customers(ranked.where(~is_large).union(slice_minima), "offer_id")
    return offers.mapInArrow(
        partial(_compute_signature_batches, orders=orders, n_bands=config.n_bands),
        _SIGNATURE_SCHEMA,
    )


def meet_in_buckets(signatures: DataFrame, config: LshConfig) -> DataFrame:
    """Self-join on LSH bucket, pairing offers eligible as the larger (``a``) with those eligible as the smaller (``b``).

    Both sides of a large bucket are split into slices, and each pair of slices is joined independently.
    """
    size, wider = F.col("size"), F.col("wider")
    entries = (
        signatures.select("offer_id", "size", F.inline("buckets"))
        .where(config.counts(wider, size, size * config.threshold))
        .withColumn("as_smaller", config.counts(wider, size, size))
    )
    bucket_sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("n_a"), F.count_if("as_smaller").alias("n_b")
    )
    entries = materialize(
        join_lookup(
            entries, materialize(bucket_sizes.where("n_a > 1 AND n_b > 0")), ["bucket"]
        )
    )

    def build_join_side(df: DataFrame, side: str) -> DataFrame:
        slice_counts = [
            F.ceil(F.col(f"n_{name}") / config.tile_offers).alias(f"slices_{name}")
            for name in "ab"
        ]
        side_cols = [
            F.col("offer_id").alias(side),
            size.alias(f"size_{side}"),
            wider.alias(f"wider_{side}"),
        ]
        return replicate_to_tiles(
            df.select("bucket", *side_cols, *slice_counts), side, F.xxhash64(side)
        )

    join_keys = ["bucket", *TILE_KEYS]
    larger = build_join_side(entries, "a")
    smaller = build_join_side(entries.where("as_smaller"), "b")
    return repartition_across_cores(larger, *join_keys).join(
        repartition_across_cores(smaller, *join_keys).hint("merge"), join_keys
    )


def _filter_by_signature_agreement(
    pairs: DataFrame, signatures: DataFrame, config: LshConfig
) -> DataFrame:
    """Drop pairs with too few matching min-hashes, where that check is cheaper than counting shared customers."""
    large_offers = signatures.where(F.col("size") > config.quickly_counted)
    both_large = F.col("size_b") > config.quickly_counted
    lookups = [
        large_offers.selectExpr(f"offer_id AS {side}", f"minima AS minima_{side}")
        for side in "ab"
    ]
    signatures_agree = (
        F.size(F.array_intersect("minima_a", "minima_b")) >= config.least_agreement
    )
    return pairs.where(~both_large).union(
        add_lookups(pairs.where(both_large), lookups)
        .where(signatures_agree)
        .select(*PAIR_COLUMNS)
    )


def find_similar_pairs(
    matrix: OfferMatrix, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return same-cluster offer ID pairs (``a`` < ``b``) whose Jaccard ``similarity`` meets the threshold.

    Candidates are verified against their full customer sets, so similarities are exact and there are no false
    positives. The result is materialized.
    """
    cells = materialize(matrix.cells)
    minima_if_large = F.when(F.col("size") > config.quickly_counted, F.col("minima"))
    signatures = materialize(
        compute_signatures(cells, config).withColumn("minima", minima_if_large)
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    candidates = materialize(
        meet_in_buckets(signatures, config)
        .where("size_a > size_b OR size_a = size_b AND a > b")
        .where(
            (size_b / size_a >= config.threshold)
            & config.counts(F.least("wider_a", "wider_b"), size_a, size_b)
        )
        .select(*PAIR_COLUMNS)
        .distinct()
    )
    overlaps = add_shared_customer_counts(
        materialize(
            _filter_by_signature_agreement(candidates, signatures, config).withColumn(
                "shared", F.lit(0)
            )
        ),
        cells,
    )
    similarity = jaccard(F.col("shared"), size_a, size_b)
    verified = overlaps.where(similarity >= config.threshold)
    return materialize(
        verified.select(F.least("a", "b"), F.greatest("a", "b"), similarity).toDF(
            "a", "b", "similarity"
        )
    )


def find_overlapping_offers(
    matrix: OfferMatrix, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return the pairs from ``find_similar_pairs`` by offer name, as ``offer_a`` and ``offer_b``."""
    named_pairs = join_offer_names(
        find_similar_pairs(matrix, config), matrix.offers
    ).select(*OFFER_KEYS, "neighbour", "similarity")
    return named_pairs.withColumnsRenamed({"offer": "offer_a", "neighbour": "offer_b"})


def nearest_offers_from_pairs(
    pairs: DataFrame, matrix: OfferMatrix, depth: int = 10
) -> DataFrame:
    """Build the ``copurchase.nearest_offers`` lists from ``find_similar_pairs`` output, truncated at the threshold."""
    both_directions = F.inline(F.expr("array(struct(a, b), struct(b AS a, a AS b))"))
    rank = F.row_number().over(
        Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    )
    ranked = pairs.select(both_directions, "similarity").withColumn(
        "neighbour_rank", rank
    )
    named_pairs = join_offer_names(
        ranked.where(F.col("neighbour_rank") <= depth), matrix.offers
    )
    return named_pairs.select(*OFFER_KEYS, "neighbour", "similarity", "neighbour_rank")

"""Approximate nearest neighbour search by cosine distance, using an inverted file (IVF) index.

Each vector is assigned to the inverted list of its nearest k-means centroid. A search probes only the lists whose
centroids are nearest to the query, and ranks their vectors by exact distance. The number of probes needed depends on
the data, so it is tuned by measuring recall against a brute-force search for a sample of queries.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from demandlake.functions.matrices import as_matrix
from demandlake.models.training import K_MEANS_SOLVER, repartition_deterministically
from demandlake.operators.joins import (
    TILE_KEYS,
    replicate_to_tiles,
    join_lookup,
    repartition_across_cores,
)
from demandlake.operators.ranking import with_ordered_id
from demandlake.scratch import materialize
from demandlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_TOP_K = 10
TARGET_RECALL = 0.97

# Vectors with a smaller norm have no meaningful direction.
MIN_VECTOR_NORM = 1e-6

# All centroids are sent to every task. They are fitted on TRAINING_SAMPLES_PER_LIST sampled vectors per list.
MAX_LISTS = 1 << 14
TRAINING_SAMPLES_PER_LIST = 32

# Number of queries searched by brute force to measure recall.
RECALL_SAMPLE_QUERIES = 500

# A large list is searched in tiles of about this many queries by this many vectors.
VECTORS_PER_TILE = 20_000

_MAX_DISTANCES_PER_BLOCK = 1 << 20
_DISTANCE_ROUNDING_FACTOR = 1e9
_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "neighbour_id": pa.int64(),
        "list": pa.int64(),
        "distance": pa.float64(),
    }
)


def _iter_block_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    block_size = max(1, _MAX_DISTANCES_PER_BLOCK // n_columns)
    return (slice(start, start + block_size) for start in range(0, n_rows, block_size))


def _find_nearest_lists(
    vectors: np.ndarray, centroids: np.ndarray, n_lists: int
) -> np.ndarray:
    """Return the ``n_lists`` lists with the nearest centroids for each vector, nearest first."""
    distances = (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T
    nearest = np.sort(np.argpartition(distances, n_lists - 1)[:, :n_lists])
    return np.take_along_axis(
        nearest, np.take_along_axis(distances, nearest, 1).argsort(kind="stable"), 1
    )


def _find_exact_neighbours(
    queries: pa.Table, members: pa.Table, depth: int
) -> pa.Table:
    """Find each query's ``depth`` nearest members by brute force, excluding self-matches.

    May return one extra neighbour per query. Distances are rounded to nine decimal places.
    """
    results = [_NEIGHBOUR_SCHEMA.empty_table()]
    if len(queries) and len(members):
        members, top_k = members.sort_by("id"), min(depth + 1, len(members))
        query_matrix, member_matrix = (
            as_matrix(table["vector"].combine_chunks()) for table in (queries, members)
        )
        for block in _iter_block_slices(len(query_matrix), len(member_matrix)):
            distances = np.rint(
                np.maximum(1 - query_matrix[block] @ member_matrix.T, 0)
                * _DISTANCE_ROUNDING_FACTOR
            ).astype(np.int64)
            nearest = np.partition(
                distances * len(member_matrix) + np.arange(len(member_matrix)),
                top_k - 1,
            )[:, :top_k]
            scaled_distances, member_indices = np.divmod(
                nearest.ravel(), len(member_matrix)
            )
            query_ids = np.repeat(queries["id"][block].to_numpy(), top_k)
            columns = [
                query_ids,
                members["id"].take(member_indices),
                members["list"].take(member_indices),
                scaled_distances / _DISTANCE_ROUNDING_FACTOR,
            ]
            results.append(
                pa.table(columns, _NEIGHBOUR_SCHEMA).filter(
                    query_ids != columns[1].to_numpy()
                )
            )
    return pa.concat_tables(results)


def _keep_top_neighbours(candidates: DataFrame, depth: int) -> DataFrame:
    # The constant limit lets Spark prune each query's candidates before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    return candidates.withColumn("neighbour_rank", rank).where(
        F.col("neighbour_rank") <= depth
    )


def normalize_vectors(df: DataFrame, vector_column: str) -> DataFrame:
    """Return ``id`` and the L2-normalized ``vector``, dropping rows with a norm below ``MIN_VECTOR_NORM``."""
    norm = F.sqrt(F.aggregate(vector_column, F.lit(0.0), lambda acc, x: acc + x * x))
    with_norm = df.select("id", vector_column, norm.alias("length")).where(
        F.col("length") >= MIN_VECTOR_NORM
    )
    return with_norm.select(
        "id", F.transform(vector_column, lambda x: x / F.col("length")).alias("vector")
    )


class VectorIndex:
    """An IVF index for finding up to ``depth`` neighbours in non-empty, materialized ``normalize_vectors`` output.

    Ties go to the smaller id, so only the first ``depth + 1`` duplicates of a vector can be returned as neighbours.
    The rest can still be queried but are not indexed, which keeps duplicates from skewing list sizes.
    """

    def __init__(
        self,
        vectors: DataFrame,
        depth: int = DEFAULT_TOP_K,
        seed: int = 0,
        tile_vectors: int = VECTORS_PER_TILE,
    ):
        self.vectors = vectors
        self.depth = depth
        self._seed = seed
        self._tile_vectors = tile_vectors
        dedup_key = F.transform(
            "vector", lambda x: F.rint(x * _DISTANCE_ROUNDING_FACTOR).cast("long")
        )
        duplicate_rank = F.row_number().over(
            Window.partitionBy(dedup_key).orderBy("id")
        )
        members = materialize(
            vectors.withColumn("place", duplicate_rank)
            .where(F.col("place") <= depth + 1)
            .drop("place")
        )
        self._centres = self._fit_centres(members, members.count())
        assigned_list = self._nearest_lists(1, np.ones(self.n_lists), 1)[0]
        self.members = materialize(members.withColumn("list", assigned_list))
        self._sizes = np.zeros(self.n_lists, np.int64)
        for list_id, size in self.members.groupBy("list").count().collect():
            self._sizes[list_id] = size

    @property
    def n_lists(self) -> int:
        return len(self._centres)

    def _sample(self, df: DataFrame, n_rows: int, limit: int) -> DataFrame:
        sample_key = F.pmod(F.xxhash64(F.lit(self._seed), "id"), F.lit(1 << 52)) / (
            1 << 52
        )
        return (
            df.where(sample_key < (2 * limit + 50) / n_rows)
            .orderBy(sample_key)
            .limit(limit)
        )

    def _fit_centres(self, members: DataFrame, n_members: int) -> np.ndarray:
        """Fit k-means centroids with random initialization, so dense regions get proportionally more lists."""
        n_lists = min(MAX_LISTS, math.ceil(2 * math.sqrt(n_members)))
        n_samples = min(n_members, n_lists * TRAINING_SAMPLES_PER_LIST)
        sample = repartition_deterministically(
            self._sample(members, n_members, n_samples), ["id"], n_samples
        )
        k_means = KMeans(
            k=n_lists,
            initMode="random",
            maxIter=8,
            seed=self._seed,
            solver=K_MEANS_SOLVER,
        )
        return np.array(
            k_means.fit(
                sample.select(array_to_vector("vector").alias("features"))
            ).clusterCenters()
        )

    def _nearest_lists(
        self, n_probes: int, list_sizes: np.ndarray, min_candidates: int
    ) -> Column:
        """Select a vector's ``n_probes`` nearest non-empty lists, or more until they hold ``min_candidates``."""
        list_ids = np.flatnonzero(list_sizes)
        centroids = self._centres[list_ids]

        def select_lists(vectors: pa.Array) -> pa.Array:
            query_matrix = as_matrix(vectors)
            selected_lists = []
            for block in _iter_block_slices(len(query_matrix), len(centroids)):
                nearest = list_ids[
                    _find_nearest_lists(
                        query_matrix[block],
                        centroids,
                        min(max(n_probes, min_candidates), len(centroids)),
                    )
                ]
                cutoffs = (list_sizes[nearest].cumsum(axis=1) < min_candidates).sum(
                    axis=1
                )
                selected_lists += [
                    ranked_lists[: max(n_probes, cutoff + 1)]
                    for ranked_lists, cutoff in zip(nearest, cutoffs)
                ]
            return pa.array(selected_lists, pa.list_(pa.int64()))

        return F.arrow_udf(select_lists, "array<long>")("vector")

    def measured_recall(self, n_queries: int = RECALL_SAMPLE_QUERIES) -> np.ndarray:
        """Measure recall on a sample of queries for 1, 2, ... probed lists."""
        queries = (
            self._sample(self.vectors, self.vectors.count(), n_queries)
            .toArrow()
            .sort_by("id")
        )
        depth = self.depth

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_exact_neighbours(
                    queries, pa.table(batch), depth
                ).to_batches()

        ground_truth = _keep_top_neighbours(
            self.members.mapInArrow(
                search_brute_force, from_arrow_schema(_NEIGHBOUR_SCHEMA)
            ),
            depth,
        ).toArrow()
        if not len(ground_truth):
            return np.ones(1)
        query_matrix = as_matrix(queries["vector"].combine_chunks())
        list_ranks = _find_nearest_lists(
            query_matrix, self._centres, self.n_lists
        ).argsort()
        neighbour_list_ranks = list_ranks[
            queries["id"].to_numpy().searchsorted(ground_truth["id"].to_numpy()),
            ground_truth["list"].to_numpy(),
        ]
        return np.bincount(neighbour_list_ranks).cumsum() / len(neighbour_list_ranks)

    def probes_for(self, target_recall: float = TARGET_RECALL) -> int:
        """Return the minimum number of probes at which ``measured_recall`` reaches ``target_recall``."""
        return int(self.measured_recall().searchsorted(target_recall)) + 1

    def search(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Find the nearest neighbours of queries from ``normalize_vectors``, excluding self-matches.

        Returns ``id``, ``neighbour_id``, ``distance`` and ``neighbour_rank``.
        """
        routed_queries = materialize(
            queries.withColumn(
                "lists", self._nearest_lists(n_probes, self._sizes, self.depth + 1)
            )
        )
        probes = routed_queries.select("id", "vector", F.explode("lists").alias("list"))
        n_slices = F.ceil(F.count("*") / self._tile_vectors)
        probe_slice_counts = probes.groupBy("list").agg(n_slices.alias("slices_a"))
        member_slice_counts = self.members.groupBy("list").agg(
            n_slices.alias("slices_b")
        )
        slices_per_list = F.broadcast(
            materialize(probe_slice_counts.join(member_slice_counts, "list"))
        )

        def group_by_tile(df: DataFrame, side: str):
            replicated = replicate_to_tiles(
                df.join(slices_per_list, "list"), side, F.xxhash64("id")
            )
            return repartition_across_cores(replicated, "list", *TILE_KEYS).groupBy(
                "list", *TILE_KEYS
            )

        tiles = group_by_tile(probes, "a").cogroup(group_by_tile(self.members, "b"))
        depth = self.depth
        candidates = tiles.applyInArrow(
            lambda tile_queries, tile_members: _find_exact_neighbours(
                tile_queries, tile_members, depth
            ),
            from_arrow_schema(_NEIGHBOUR_SCHEMA),
        )
        return _keep_top_neighbours(candidates.drop("list"), depth)


def with_nearest_neighbours(
    df: DataFrame,
    key_column: str,
    vector_column: str,
    depth: int = DEFAULT_TOP_K,
    target_recall: float = TARGET_RECALL,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``depth`` nearest ``neighbours``, identified by the unique ``key_column``, and ``distances``.

    Recall is approximately ``target_recall``. Distances are exact and sorted ascending, with ties broken by key.
    A row has fewer than ``depth`` neighbours only if there are too few other eligible rows. A vector with a
    near-zero norm gets empty arrays and is never returned as a neighbour.
    """
    with_ids = with_ordered_id(df, [key_column], "id")
    vectors = materialize(normalize_vectors(with_ids, vector_column))
    empty_arrays = {
        "neighbours": F.slice(F.array(key_column), 1, 0),
        "distances": F.array().cast("array<double>"),
    }
    if vectors.isEmpty():
        return with_ids.withColumns(empty_arrays).drop("id")
    index = VectorIndex(vectors, depth, seed)
    neighbours = index.search(vectors, index.probes_for(target_recall))
    key_lookup = with_ids.select(
        F.col("id").alias("neighbour_id"), F.col(key_column).alias("neighbours")
    )
    ranked = F.sort_array(
        F.collect_list(
            F.expr("struct(neighbour_rank, neighbours, distance AS distances)")
        )
    )
    nearest = (
        join_lookup(neighbours, key_lookup, ["neighbour_id"], costly=True)
        .groupBy("id")
        .agg(ranked.alias("nearest"))
    )
    output_columns = {
        column: F.coalesce(f"nearest.{column}", default)
        for column, default in empty_arrays.items()
    }
    return (
        with_ids.join(nearest, "id", "left")
        .withColumns(output_columns)
        .drop("id", "nearest")
    )

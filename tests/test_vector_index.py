"""Test the inverted file (IVF) index against brute-force nearest-neighbour search."""

import numpy as np
import pyarrow as pa
import pytest

from demandlake.operators.vector_index import (
    VectorIndex,
    normalize_vectors,
    with_nearest_neighbours,
)
from demandlake.queries import recommender
from demandlake.scratch import materialize
from tests.support import collect_sorted_rows


def cosine_distances(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        1 - unit_vectors @ unit_vectors.T + np.diag(np.full(len(unit_vectors), np.inf))
    )


def validate_and_compute_recall(neighbours_df, k: int = 10) -> float:
    """Assert that neighbour lists are full-length, sorted and have exact distances, then return recall@k."""
    pdf = neighbours_df.toPandas()
    is_nonzero = np.linalg.norm(np.stack(pdf.factors), axis=1) >= 1e-6
    assert all(
        len(row.neighbours) == len(row.distances) == 0
        for row in pdf[~is_nonzero].itertuples()
    )
    pdf = pdf[is_nonzero].reset_index()
    distance_matrix = cosine_distances(np.stack(pdf.factors))
    index_by_offer = dict(zip(pdf.offer, pdf.index))
    hits = []
    for row, exact_distances in zip(pdf.itertuples(), distance_matrix):
        results = list(zip(row.distances, row.neighbours))
        assert len(set(row.neighbours)) == min(k, len(pdf) - 1) and results == sorted(
            results
        )
        assert np.allclose(
            row.distances,
            exact_distances[[index_by_offer[name] for name in row.neighbours]],
            atol=1e-8,
        )
        hits += list(row.distances <= np.sort(exact_distances)[len(results) - 1] + 1e-8)
    return np.mean(hits)


def make_offer_factors(spark, vectors):
    names = pa.array([f"{n:05}" for n in range(len(vectors))], pa.string())
    return spark.createDataFrame(
        pa.table(
            {"offer": names, "factors": pa.array(list(vectors), pa.list_(pa.float64()))}
        )
    )


def test_latent_neighbours_have_high_recall(spark, small_dir):
    neighbours_df = recommender.latent_neighbours_approx(spark, small_dir)
    assert neighbours_df.columns == [
        "offer",
        "n_customers",
        "factors",
        "neighbours",
        "distances",
    ]
    assert validate_and_compute_recall(neighbours_df) >= 0.95


def test_recall_stays_high_with_unclustered_duplicate_and_zero_vectors(spark):
    rng = np.random.default_rng(0)
    parallel_vectors = np.outer(rng.integers(1, 5, 1000), np.ones(12))
    factors_df = make_offer_factors(
        spark, [*parallel_vectors, *rng.normal(size=(2000, 12)), np.zeros(12)]
    )
    neighbours_df = materialize(with_nearest_neighbours(factors_df, "offer", "factors"))
    assert validate_and_compute_recall(neighbours_df) >= 0.95
    assert neighbours_df.where("offer = '00777'").first().neighbours == [
        f"{n:05}" for n in range(10)
    ]


@pytest.mark.parametrize("n_offers", [0, 1, 3])
def test_small_catalogue_returns_all_other_offers_as_neighbours(spark, n_offers):
    neighbours_df = with_nearest_neighbours(
        make_offer_factors(spark, [[1.0, 0], [-2.0, 0], [0, 1.0]][:n_offers]),
        "offer",
        "factors",
    )
    expected = {0: [], 1: [([],)], 3: [([1, 1],), ([1, 2],), ([1, 2],)]}
    assert collect_sorted_rows(neighbours_df, "distances") == expected[n_offers]


def test_clustered_vectors_need_few_probes_and_tiling_does_not_change_results(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(60, 8))[np.arange(3000) % 60]
        + rng.normal(size=(3000, 8)) * 0.1
    )
    factors_df = make_offer_factors(spark, points).selectExpr(
        "bigint(offer) AS id", "factors"
    )
    vectors_df = materialize(normalize_vectors(factors_df, "factors"))
    index = VectorIndex(vectors_df)
    n_probes = index.probes_for(0.97)
    pairs = collect_sorted_rows(
        index.search(vectors_df, n_probes), "id", "neighbour_id"
    )
    exact_pairs = {
        (query_id, neighbour_id)
        for query_id, top_k in enumerate(cosine_distances(points).argsort()[:, :10])
        for neighbour_id in top_k
    }
    assert n_probes <= index.n_lists / 15 and index.members.count() == 3000
    assert len(exact_pairs & set(pairs)) / len(exact_pairs) == pytest.approx(
        index.measured_recall()[n_probes - 1], abs=0.02
    )
    assert (
        collect_sorted_rows(
            VectorIndex(vectors_df, tile_vectors=40).search(vectors_df, n_probes),
            "id",
            "neighbour_id",
        )
        == pairs
    )

import numpy as np
import pytest

from demandlake.models.clustering import compare_clusterings, vote
from demandlake.models.mixture import fit_mixture
from demandlake.operators.cabinet_features import (
    INDEXED_COLUMNS,
    FEATURE_KEYS,
    SCALED_COLUMNS,
    build_cluster_features,
    assemble_cluster_vectors,
)
from demandlake.operators.encoding import build_min_max_exprs
from demandlake.plans.clustering import build_feature_space
from demandlake.queries import clusters
from demandlake.queries.clusters_sql import CLUSTER_FEATURES
from demandlake.queries.ingest_sql import with_prepared_transactions
from tests.support import connect_duckdb, collect_sorted_rows, transactions


def test_each_cabinet_is_assigned_its_most_frequent_cluster(spark, small_dir):
    actual = clusters.cabinet_clustering_job(spark, small_dir).toPandas()
    reference_sql = with_prepared_transactions(
        f"SELECT device_name, count(*) FROM ({CLUSTER_FEATURES}) GROUP BY 1"
    )
    assert sorted(zip(actual.device_name, actual.feature_rows)) == sorted(
        connect_duckdb(small_dir).sql(reference_sql).fetchall()
    )
    votes = np.stack(actual.votes)
    assert (votes.sum(axis=1) == actual.feature_rows).all() and (
        votes.argmax(axis=1) == actual.cluster_id
    ).all()
    assert votes.shape[1] == 3 and np.count_nonzero(votes.sum(axis=0)) >= 2


def test_assigns_clusters_with_too_few_rows_for_mixture(spark):
    lines = [
        {"device_name": name, "barcode": str(n)}
        for name in ("Hall", "Lobby")
        for n in range(4)
    ]
    assignments = build_feature_space(transactions(spark, lines)).assign(
        "mixture", n_clusters=3, seed=0
    )
    assert collect_sorted_rows(vote(assignments, 3), "device_name", "feature_rows") == [
        ("Hall", 1),
        ("Lobby", 1),
    ]


def test_vote_breaks_ties_by_lowest_cluster_id(spark):
    assignments = spark.createDataFrame(
        [("Lobby", 2), ("Lobby", 1)], "device_name string, prediction int"
    )
    assert collect_sorted_rows(vote(assignments, 3)) == [("Lobby", 1, 2, [0, 1, 1])]


def test_constant_and_null_values_scale_to_zero(spark):
    df = spark.createDataFrame(
        [(5.0, 1.0), (5.0, 3.0), (5.0, None)], "same double, varied double"
    )
    assert collect_sorted_rows(df.withColumns(build_min_max_exprs(df, df.columns))) == [
        (0, 0),
        (0, 0),
        (0, 1),
    ]


def test_comparison_recovers_two_synthetic_cabinet_clusters(spark):
    profiles = [
        {
            "new_location": "Northland",
            "segment_1": "Office",
            "category": "Drinks",
            "price_euro": 1.0,
        },
        {
            "new_location": "Southland",
            "segment_1": "Hotel",
            "category": "Meals",
            "price_euro": 9.0,
        },
    ]
    lines = [
        {
            **profiles[cabinet // 6],
            "device_name": f"cabinet {cabinet:02}",
            "barcode": str(n),
            "name_clean": f"item {n}",
        }
        for cabinet in range(12)
        for n in range(30)
    ]
    comparison = compare_clusterings(
        build_feature_space(transactions(spark, lines)), counts=(2, 3)
    )
    best = collect_sorted_rows(
        comparison.where("is_best"),
        "n_clusters",
        "smallest_cluster",
        "largest_cluster",
        "vote_agreement",
    )
    assert comparison.count() == 4 and best == [(2, 6, 6, 1.0)]


def test_sparse_vectors_contain_all_encoded_values(spark, tiny_dir):
    encoded = (
        clusters.cluster_features_encoded(spark, tiny_dir)
        .toPandas()
        .sort_values(FEATURE_KEYS)
    )
    vectors = (
        assemble_cluster_vectors(clusters.cluster_features(spark, tiny_dir))
        .toPandas()
        .sort_values(FEATURE_KEYS)
        .features
    )
    codes = encoded[list(INDEXED_COLUMNS.values())]
    expected = np.hstack(
        [
            encoded[list(SCALED_COLUMNS.values())],
            codes / codes.max(),
            np.stack(encoded.one_hot),
        ]
    )
    assert np.array_equal([vector.toArray() for vector in vectors], expected)
    assert max(len(vector.values) for vector in vectors) <= 10


@pytest.fixture(scope="module")
def collinear() -> tuple[np.ndarray, np.ndarray]:
    """Return points and labels for three clusters: a narrow one inside a wide one, and a well-separated third.

    The columns include a constant, a linear combination and two indicators that sum to one.
    """
    rng = np.random.default_rng(0)
    labels = np.arange(900) % 3
    x, y = (
        rng.normal(size=(900, 2)) * np.array([0.05, 1, 0.3])[labels, None]
        + np.array([0, 0.5, 9])[labels, None]
    ).T
    return (
        np.column_stack([x, np.full(900, 7.0), y, 2 * x - y, labels == 2, labels != 2]),
        labels,
    )


def make_points_df(spark, points: np.ndarray):
    return spark.createDataFrame(
        [(row,) for row in points.tolist()], "point array<double>"
    ).coalesce(3)


def test_mixture_on_collinear_columns_matches_reference_em(spark, collinear):
    points, labels = collinear
    mixture = fit_mixture(make_points_df(spark, points), points[:3])
    assert mixture.columns.tolist() == [0, 2, 4]
    assert (mixture.log_densities(points).argmax(axis=1) == labels).mean() > 0.98

    features = points[:, mixture.columns]
    log_likelihoods = [-np.inf]
    weights = np.eye(3)[
        ((points[:, None] - points[:3]) ** 2).sum(axis=2).argmin(axis=1)
    ]
    while len(log_likelihoods) < 2 or log_likelihoods[-1] - log_likelihoods[-2] >= 1e-3:
        densities = []
        for component_weights in weights.T:
            centered = features - np.average(
                features, axis=0, weights=component_weights
            )
            covariance = np.cov(
                features.T, aweights=component_weights, bias=True
            ) + 1e-6 * np.eye(3)
            kernel = np.exp(
                -(centered @ np.linalg.inv(covariance) * centered).sum(axis=1) / 2
            )
            densities.append(
                component_weights.mean()
                * kernel
                / np.sqrt(np.linalg.det(2 * np.pi * covariance))
            )
        weights = (densities / np.sum(densities, axis=0)).T
        log_likelihoods.append(np.log(np.sum(densities, axis=0)).mean())
    assert mixture.shares == pytest.approx(weights.mean(axis=0), abs=1e-6)
    assert mixture.means == pytest.approx(
        weights.T @ features / weights.sum(axis=0)[:, None], abs=1e-6
    )


def test_single_row_and_empty_components_do_not_degenerate(spark):
    points = np.array([[0.0, 1], [0, 1], [5, 0]])
    mixture = fit_mixture(
        make_points_df(spark, points), np.array([[0.0, 1], [99, 99], [5, 0]])
    )
    assert mixture.log_densities(points).argmax(axis=1).tolist() == [0, 0, 2]
    assert fit_mixture(make_points_df(spark, points[:1]), points[:1]).log_densities(
        points[:1]
    ).tolist() == [[0]]


def test_fit_mixture_raises_when_not_converged(spark, collinear):
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_mixture(make_points_df(spark, collinear[0]), collinear[0][:3], max_steps=2)


def test_cluster_features_match_hand_computed_values(spark):
    top_seller_lines = [
        {
            "sold_at": "2022-03-01",
            "price_euro": 1.0,
            "total_count": 5,
            "total_sum_euro": 5.0,
        },
        {
            "sold_at": "2022-03-11 23:00",
            "price_euro": 4.0,
            "total_count": -1,
            "total_sum_euro": -0.5,
        },
        {
            "sold_at": None,
            "price_euro": None,
            "total_count": None,
            "total_sum_euro": None,
        },
    ]
    other_lines = [
        {"barcode": code, "name_clean": code, "sold_at": "2022-01-01"} for code in "xyz"
    ]
    features = build_cluster_features(
        transactions(spark, top_seller_lines + other_lines)
    )
    assert collect_sorted_rows(
        features, "name_clean", "mean_price", "units", "revenue", "cab_age"
    ) == [("cola", 2.5, 4, 4.5, 10)]

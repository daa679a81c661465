"""Test pruned nearest-neighbour searches against brute-force all-pairs comparison."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from demandlake.operators import content, copurchase, factors, minhash, offers, products
from demandlake.operators.content import ContentIndex
from demandlake.operators.purchases import (
    CLUSTER_COLUMN,
    assign_single_cluster,
    filter_named_products,
    filter_valid_purchases,
)
from demandlake.plans.recommend import Recommender, RecommendSettings
from demandlake.queries import recommender
from demandlake.queries import recommender_sql as sql
from demandlake.schemas import to_ddl
from demandlake.sources.tables import read_table, read_transactions
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_order_lines,
    collect_sorted_rows,
    submit_selected_cases,
    write_tables,
)


def load_purchase_lines(spark, data_dir: str):
    return assign_single_cluster(
        filter_named_products(
            filter_valid_purchases(read_transactions(spark, data_dir))
        )
    )


@pytest.fixture(scope="module")
def staff_dir(tmp_path_factory) -> str:
    """Write a skewed dataset: many small baskets, plus staff baskets (two identical) covering 10-100% of the catalogue."""
    rng = random.Random(11)
    catalogue = [f"item {n}" for n in range(150)]
    baskets = [
        rng.choices(catalogue, [1 / (n + 1) for n in range(150)], k=rng.randint(1, 4))
        for _ in range(400)
    ]
    baskets += [
        rng.sample(catalogue, size) for size in (15, 20, 40, 75, 75, 110, 150)
    ] + [catalogue[50:]] * 2
    purchases = [
        {"customer_id": f"card {n}", "name_clean": name}
        for n, basket in enumerate(baskets)
        for name in basket
    ]
    return write_tables(
        tmp_path_factory.mktemp("staff"),
        cabinet_transactions=make_order_lines(purchases),
    )


@pytest.fixture(scope="module")
def staff_matrix(spark, staff_dir):
    return offers.build_offer_matrix(
        offers.interactions(load_purchase_lines(spark, staff_dir)), quantile=0
    )


def remove_popularity_filter(query: str) -> str:
    return query.replace("quantile_cont(interactions, 0.8)", "min(interactions)")


@pytest.fixture(scope="module")
def offer_searches(request, staff_matrix, staff_dir):
    def check_case(case: tuple[str, int]) -> None:
        metric, max_basket = case
        search_fn, query = {
            "jaccard": (copurchase.nearest_offers, sql.JACCARD_NEIGHBOURS),
            "cosine": (copurchase.cosine_neighbours, sql.COSINE_NEIGHBOURS),
        }[metric]
        assert_matches_sql(
            search_fn(staff_matrix, max_basket=max_basket).drop(CLUSTER_COLUMN),
            staff_dir,
            remove_popularity_filter(query),
        )

    return submit_selected_cases(request, "case", check_case)


@pytest.mark.parametrize(
    "case", [(m, size) for m in ("jaccard", "cosine") for size in (0, 10, 120)], ids=str
)
def test_max_basket_does_not_change_neighbours(case, offer_searches):
    offer_searches[case].result()


def test_nearest_offers_respects_per_offer_depth(staff_matrix, staff_dir):
    requested_df = staff_matrix.offers.selectExpr(
        CLUSTER_COLUMN, "offer", "int(right(offer, 1)) * 3 AS depth"
    ).where("depth > 0")
    neighbours_df = copurchase.nearest_offers(
        staff_matrix, 27, wanted=requested_df, max_basket=10
    ).drop(CLUSTER_COLUMN)
    expected_sql = (
        f"{sql.RANKED_BY_CUSTOMERS} QUALIFY neighbour_rank <= right(offer, 1)::INT * 3"
    )
    assert_matches_sql(neighbours_df, staff_dir, remove_popularity_filter(expected_sql))


def test_full_catalogue_baskets_avoid_self_join_explosion(spark):
    # A self-join on customer_id would produce 2.7 billion rows.
    purchases_df = spark.range(90_000).selectExpr(
        "lpad(string(id div 3), 5, '0') AS offer", "string(id % 3) AS customer_id"
    )
    neighbours_df = copurchase.nearest_offers(
        offers.build_offer_matrix(assign_single_cluster(purchases_df)), depth=2
    )
    assert collect_sorted_rows(
        neighbours_df.groupBy("neighbour", "similarity").count()
    ) == [
        ("00000", 1.0, 29_999),
        ("00001", 1.0, 29_999),
        ("00002", 1.0, 2),
    ]


def _exact_pairs(data_dir: str, overlaps_sql: str) -> set:
    query = f"SELECT offer, neighbour, similarity FROM ({overlaps_sql}) WHERE offer < neighbour AND similarity >= 0.2"
    return set(connect_duckdb(data_dir).sql(query).fetchall())


def test_minhash_pairs_have_no_false_positives_and_high_recall(
    spark, small_dir, staff_matrix, staff_dir
):
    staff_pairs_df = minhash.find_overlapping_offers(
        staff_matrix, minhash.LshConfig(max_basket=10)
    ).drop(CLUSTER_COLUMN)
    for pairs_df, exact_pairs in [
        (
            recommender.jaccard_pairs_approx(spark, small_dir),
            _exact_pairs(small_dir, sql.OFFER_OVERLAPS),
        ),
        (
            staff_pairs_df,
            _exact_pairs(staff_dir, remove_popularity_filter(sql.OFFER_OVERLAPS)),
        ),
    ]:
        pairs = collect_sorted_rows(pairs_df)
        assert (
            set(pairs) <= exact_pairs
            and len(set(pairs)) == len(pairs) >= 0.99 * len(exact_pairs) > 30
        )


def test_minhash_finds_large_offer_pairs_at_similarity_threshold(spark):
    # 100 pairs of offers with 1500 customers each, of whom 500 are shared.
    customers_df = spark.range(100 * 2500).selectExpr(
        "string(id) AS customer_id", "id div 2500 AS pair", "id % 2500 AS n"
    )
    offer_filters = [("a", "n < 1500"), ("b", "n >= 1000")]
    left_df, right_df = [
        customers_df.where(condition).withColumn(
            "offer", F.concat("pair", F.lit(suffix))
        )
        for suffix, condition in offer_filters
    ]
    matrix = offers.build_offer_matrix(assign_single_cluster(left_df.union(right_df)))
    similarities = collect_sorted_rows(
        minhash.find_overlapping_offers(matrix), "similarity"
    )
    assert set(similarities) == {(0.2,)} and len(similarities) >= 98


@pytest.fixture(scope="module")
def content_searches(request, spark, small_dir):
    profiles_df = products.build_content_profiles(load_purchase_lines(spark, small_dir))

    def check_case(case: tuple[int, int]) -> None:
        max_postings, depth = case
        neighbours_df = ContentIndex(
            profiles_df, read_table(spark, small_dir, "stop_words"), max_postings
        ).nearest_products(depth)
        assert_matches_sql(
            neighbours_df.drop(CLUSTER_COLUMN),
            small_dir,
            f"{sql.RANKED_BY_CONTENT} QUALIFY neighbour_rank <= {depth}",
        )

    return submit_selected_cases(request, "case", check_case)


@pytest.mark.parametrize(
    "case", [(0, 1), (30, 5), (120, 2), (120, 60), (10_000, 400)], ids=str
)
def test_pruning_common_terms_does_not_change_neighbours(case, content_searches):
    content_searches[case].result()


def test_approximate_reach_is_within_tolerance(spark, small_dir):
    estimates_pdf = (
        recommender.product_reach_approx(spark, small_dir)
        .toPandas()
        .set_index("name_clean")
        .sort_index()
    )
    by_product = load_purchase_lines(spark, small_dir).toPandas().groupby("name_clean")
    assert estimates_pdf.n_lines.equals(by_product.size())
    assert np.allclose(
        estimates_pdf.n_customers, by_product.customer_id.nunique(), rtol=0.03
    )
    assert np.allclose(estimates_pdf.n_orders, by_product.order_id.nunique(), rtol=0.03)


def test_high_cardinality_reach_estimates_ignore_duplicates_and_row_order(spark):
    lines_df = spark.range(0, 90_000, 1, 1).selectExpr(
        "string(id % 3) AS name_clean", "string(id) AS customer_id"
    )
    lines_df = lines_df.withColumn("order_id", F.lit(None).cast("bigint"))
    estimates = collect_sorted_rows(
        products.estimate_reach(lines_df), "n_customers", "n_orders"
    )
    assert estimates == collect_sorted_rows(
        products.estimate_reach(lines_df.union(lines_df).repartition(5)),
        "n_customers",
        "n_orders",
    )
    assert estimates == [(pytest.approx(30_000, rel=0.03), 0)] * 3


def test_approximate_tercile_edges_are_within_tolerance(spark, small_dir):
    exact_pdf = connect_duckdb(small_dir).sql(sql.PRODUCT_TERCILE_LABELS).df()
    edges = recommender.tercile_edges_approx(spark, small_dir).collect()
    assert len(edges) == 4
    for measure, edge_no, n_products, edge in edges:
        values = exact_pdf[measure].dropna()
        assert n_products == len(values)
        assert (
            (values < edge - 1e-9).mean() - 0.01
            <= edge_no / 3
            <= (values <= edge + 1e-9).mean() + 0.01
        )


def track_join_row_counts(monkeypatch, module, join_fn_name: str) -> list[int]:
    """Patch the module's join function to record each call's output row count before downstream filtering."""
    row_counts = []
    original_join = getattr(module, join_fn_name)

    def join_and_count(*args):
        joined_df = original_join(*args)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(module, join_fn_name, join_and_count)
    return row_counts


def test_copurchase_join_scales_near_linearly_with_overlapping_large_baskets(
    spark, monkeypatch
):
    row_counts = track_join_row_counts(monkeypatch, copurchase, "_meet_in_bands")
    rng = random.Random(0)
    cards_by_offer_group = [rng.sample(range(24), 12) for _ in range(20)]
    for n_offers in (1000, 4000):
        purchases = [
            (f"{n:04}", f"staff {card}")
            for n in range(n_offers)
            for card in cards_by_offer_group[n % 20]
        ]
        purchases += [
            (f"{n:04}", f"card {n} {customer}")
            for n in range(n_offers)
            for customer in range(rng.randrange(20))
        ]
        matrix = offers.build_offer_matrix(
            assign_single_cluster(
                spark.createDataFrame(purchases, ["offer", "customer_id"])
            ),
            0,
        )
        copurchase.nearest_offers(matrix, depth=3, max_basket=100)
    assert 0 < row_counts[1] < 5 * row_counts[0]


def test_minhash_join_scales_linearly_with_random_large_baskets(spark, monkeypatch):
    """Almost all offer pairs share staff cards, but each offer meets the similarity threshold with only one other."""
    row_counts = track_join_row_counts(monkeypatch, minhash, "meet_in_buckets")
    rng = random.Random(0)
    for n_offers in (500, 2000):
        purchases = [
            (f"{n:04}", f"staff {card}")
            for n in range(n_offers)
            for card in rng.sample(range(8), 4)
        ]
        purchases += [
            (f"{n:04}", f"twins {n // 2} {customer}")
            for n in range(n_offers)
            for customer in range(10)
        ]
        purchases += [
            (f"{n:04}", f"card {n} {customer}")
            for n in range(n_offers)
            for customer in range(rng.randint(5, 15))
        ]
        matrix = offers.build_offer_matrix(
            assign_single_cluster(
                spark.createDataFrame(purchases, ["offer", "customer_id"])
            ),
            0,
        )
        pairs = collect_sorted_rows(
            minhash.find_overlapping_offers(matrix, minhash.LshConfig(max_basket=100)),
            "offer_a",
            "offer_b",
        )
        assert (
            all(int(a) // 2 == int(b) // 2 for a, b in pairs)
            and len(pairs) >= 0.99 * n_offers / 2
        )
    assert 0 < row_counts[1] < 4.5 * row_counts[0]


def test_splitting_skewed_buckets_does_not_change_pairs(staff_matrix, monkeypatch):
    unsplit_pairs = collect_sorted_rows(minhash.find_similar_pairs(staff_matrix))
    monkeypatch.setattr(minhash, "SLICE_CUSTOMERS", 5)
    assert (
        collect_sorted_rows(
            minhash.find_similar_pairs(staff_matrix, minhash.LshConfig(tile_offers=16))
        )
        == unsplit_pairs
    )


def test_minhash_neighbours_have_high_recall_at_or_above_threshold(spark, small_dir):
    expected = (
        connect_duckdb(small_dir)
        .sql(f"FROM ({sql.JACCARD_NEIGHBOURS}) WHERE similarity >= 0.2")
        .fetchall()
    )
    actual = collect_sorted_rows(
        recommender.jaccard_neighbours_approx(spark, small_dir)
    )
    assert (
        len(expected)
        >= len(actual)
        >= len(set(actual) & set(expected))
        >= 0.98 * len(expected)
        > 30
    )


def test_recommender_supports_minhash_neighbours(spark, staff_dir):
    model = Recommender(
        load_purchase_lines(spark, staff_dir),
        None,
        RecommendSettings(popularity_quantile=0, min_similarity=0.3),
    )
    requested_df = model.matrix.offers.selectExpr(
        CLUSTER_COLUMN, "offer", "int(right(offer, 1)) AS depth"
    ).where("depth > 0")
    expected = f"FROM ({sql.RANKED_BY_CUSTOMERS}) WHERE similarity >= 0.3 AND neighbour_rank <= right(offer, 1)::INT"
    expected = set(
        connect_duckdb(staff_dir).sql(remove_popularity_filter(expected)).fetchall()
    )
    actual = set(
        collect_sorted_rows(model.by_customers(9, requested_df).drop(CLUSTER_COLUMN))
    )
    assert (
        len(expected)
        >= len(actual)
        >= len(actual & expected)
        >= 0.98 * len(expected)
        > 30
    )


def test_content_join_scales_linearly_with_number_of_small_sites(spark, monkeypatch):
    row_counts = track_join_row_counts(monkeypatch, content, "_meet")
    for n_sites in (20, 80):
        sites = [f"hall{n}" for n in range(n_sites) for _ in range(12)] + [
            f"kiosk{n}" for n in range(10 * n_sites)
        ]
        rows = [
            (0, str(n), "meals", "north", site, "office", "soup", "low", "low")
            for n, site in enumerate(sites)
        ]
        profiles_df = spark.createDataFrame(
            rows, [*content.PROFILE_KEYS, *products.LABEL_COLUMNS]
        )
        ContentIndex(profiles_df, None, max_postings=10).nearest_products()
    assert 0 < sum(row_counts[2:]) < 4.5 * sum(row_counts[:2])


@pytest.mark.parametrize("n_factors", [5, 200])
def test_latent_factors_are_the_leading_singular_vectors(staff_matrix, n_factors):
    factors_pdf = (
        factors.compute_latent_factors(staff_matrix, n_factors)
        .toPandas()
        .set_index("offer")
        .sort_index()
    )
    cells_pdf = staff_matrix.cells.join(
        staff_matrix.offers.select("offer_id", "offer"), "offer_id"
    ).toPandas()
    matrix = pd.crosstab(cells_pdf.offer, cells_pdf.customer_id).to_numpy()
    vectors = np.stack(factors_pdf.factors)
    singular_values = np.linalg.svd(matrix, compute_uv=False)[
        : min(n_factors, np.linalg.matrix_rank(matrix))
    ]
    assert (factors_pdf.n_customers == matrix.sum(axis=1)).all()
    assert vectors.T @ vectors / np.outer(
        singular_values, singular_values
    ) == pytest.approx(np.eye(len(singular_values)), abs=0.005)
    assert (
        np.linalg.norm(
            matrix @ matrix.T @ vectors - singular_values**2 * vectors, axis=0
        )
        < 0.03 * singular_values**3
    ).all()


def test_latent_factors_raise_when_not_converged(staff_matrix):
    with pytest.raises(ArithmeticError, match="not converged"):
        factors.compute_latent_factors(staff_matrix, max_steps=1)


def test_tfidf_weights_match_manual_calculation(spark):
    rows = [
        (0, "a", "Hot Soup", "x", "the", "x", "soup", None, None),
        (0, "b", "hot", "x", "x", "x", "x", None, None),
    ]
    profiles_df = spark.createDataFrame(
        rows,
        to_ddl(
            dict.fromkeys([*content.PROFILE_KEYS, *products.LABEL_COLUMNS], "string")
        ),
    )
    weights_df = content.compute_tfidf_weights(
        profiles_df, spark.createDataFrame([("the",)], "word string")
    )
    soup_tfidf = 2 * (np.log(3 / 2) + 1)
    assert collect_sorted_rows(weights_df, "name_clean", "term", "weight") == [
        ("a", "hot", pytest.approx(1 / np.hypot(1, soup_tfidf))),
        ("a", "soup", pytest.approx(soup_tfidf / np.hypot(1, soup_tfidf))),
        ("b", "hot", 1.0),
    ]

"""Test the recommender against a reference implementation that processes one cabinet at a time."""

from collections import defaultdict

import pyarrow.compute as pc
import pytest

from demandlake import files, scratch
from demandlake.operators import assortment, hybrid, offers
from demandlake.operators.purchases import CLUSTER_COLUMN, assign_single_cluster
from demandlake.plans import recommend
from demandlake.plans.clustering import read_cluster_map
from demandlake.queries import recommender
from demandlake.queries import recommender_sql as sql
from demandlake.queries.cabinets_sql import REVENUE_CENTS
from demandlake.queries.ingest_sql import PREPARE_TRANSACTIONS
from demandlake.session import run_in_parallel
from tests.support import (
    write_dirty_copy,
    connect_duckdb,
    collect_sorted_rows,
    transactions,
    write_tables,
)


class ReferenceRecommender:
    def __init__(self, data_dir: str):
        self._db = connect_duckdb(data_dir)
        order_by_rank = "ORDER BY neighbour_rank"
        self.by_customers = self._lists(
            f"SELECT offer, neighbour FROM ({sql.RANKED_BY_CUSTOMERS}) {order_by_rank}"
        )
        self.by_content = self._lists(
            f"SELECT name_clean, neighbour FROM ({sql.RANKED_BY_CONTENT}) {order_by_rank}"
        )
        self.stocked = self._lists(
            f"SELECT device_name, name_clean FROM ({sql.RECENT_ASSORTMENT})"
        )
        self.top_tail = self._lists(
            f"SELECT device_name, t FROM ({sql.TOP_TAIL_PRODUCTS}) t ORDER BY product_rank"
        )
        self.popular = set(
            self._lists(f"SELECT offer, interactions FROM ({sql.POPULAR_OFFERS})")
        )
        ranking_sql = f"SELECT device_name, {REVENUE_CENTS} FROM ({sql.PURCHASES}) GROUP BY 1 ORDER BY 2 DESC, 1"
        self.cabinets = [name for name in self._lists(ranking_sql) if name is not None]
        self.served = self.cabinets[: len(self.cabinets) * 70 // 100]

    def _lists(self, query: str) -> dict[str, list]:
        values_by_key = defaultdict(list)
        for key, value in self._db.sql(query).fetchall():
            values_by_key[key].append(value)
        return values_by_key

    def hybrid(self, product: str, k: int) -> list[str]:
        item_based, content_based = (
            self.by_customers[product][:k],
            self.by_content[product][:k],
        )
        overlap = [name for name in item_based if name in content_based]
        item_based, content_based = (
            [name for name in names if name not in overlap]
            for names in (item_based, content_based)
        )
        return (
            overlap
            + item_based[: round(0.6 * (k - len(overlap)))]
            + content_based[: round(0.4 * (k - len(overlap)))]
        )

    def merged(self, cabinet: str) -> list[tuple]:
        rows = [row for row in self.top_tail[cabinet] if row["quota_ok"]]
        merge_targets = {
            row["top_product"]: row["top_product"]
            for row in rows
            if row["top_product"] in self.popular
        }
        for product in list(merge_targets):
            if merge_targets[product] == product:
                neighbours = self.by_customers[product][:3]
                merge_targets = {
                    name: product if target in neighbours else target
                    for name, target in merge_targets.items()
                }
        representatives = [
            name for name, target in merge_targets.items() if name == target
        ]
        merged_quotas = [
            sum(
                row["quota"]
                for row in rows
                if merge_targets.get(row["top_product"]) == name
            )
            for name in representatives
        ]
        return [
            (cabinet, n + 1, name, merged_quotas[n], rows[n]["tail_product"])
            for n, name in enumerate(representatives)
        ]

    def picks(self, cabinet: str) -> list[tuple]:
        selected = {}
        for _, _, product, quota, _ in self.merged(cabinet):
            for k in [quota * factor for factor in (2, 4, 6, 8, 10, 12) if quota >= 1]:
                candidates = [
                    name
                    for name in self.hybrid(product, k)
                    if name not in self.stocked[cabinet]
                ]
                if len(set(candidates) - set(selected)) >= quota:
                    selected |= {
                        name: (product, k)
                        for name in candidates[:quota]
                        if name not in selected
                    }
                    break
        return [
            (cabinet, n + 1, offer, *source)
            for n, (offer, source) in enumerate(selected.items())
        ]

    def recommendations(self, cabinet: str) -> list[tuple]:
        new_offers = [
            pick[2]
            for pick in self.picks(cabinet)
            if set(pick[2].split(" + ")) - set(self.stocked[cabinet])
        ]
        return [
            (cabinet, n + 1, offer)
            for n, offer in enumerate(new_offers)
            if len(new_offers) >= 3
        ]


def collect_for_cabinets(step, cabinets) -> list[tuple]:
    return sorted(row for cabinet in cabinets for row in step(cabinet))


def build_reference_on_prepared(
    data_dir: str, output_dir, cabinets: list[str] | None = None
) -> ReferenceRecommender:
    db = connect_duckdb(data_dir)
    lines = db.sql(PREPARE_TRANSACTIONS).to_arrow_table()
    lines = (
        lines
        if cabinets is None
        else lines.filter(pc.field("device_name").isin(cabinets))
    )
    stop_words = db.sql("SELECT * FROM stop_words").to_arrow_table()
    return ReferenceRecommender(
        write_tables(
            output_dir,
            cabinet_transactions=lines.to_pylist(),
            stop_words=stop_words.to_pylist(),
        )
    )


def test_product_merge_and_quota_fill_match_reference(spark, small_dir, tmp_path):
    data_dirs = [small_dir, write_dirty_copy(small_dir, tmp_path)]
    queries = [recommender.merged_top_products, recommender.quota_fill]
    jobs = [
        lambda q=query, d=data_dir: collect_sorted_rows(q(spark, d))
        for data_dir in data_dirs
        for query in queries
    ]
    actual = run_in_parallel(spark, jobs)
    expected = [
        collect_for_cabinets(step, reference.cabinets)
        for reference in map(ReferenceRecommender, data_dirs)
        for step in (reference.merged, reference.picks)
    ]
    assert actual == expected and all(expected)


@pytest.fixture(scope="module")
def runs(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("recommend"))
    jobs = [
        lambda: recommend.run(spark, small_dir, f"{output_dir}/fleet"),
        lambda: recommend.run_by_cluster(spark, small_dir, f"{output_dir}/clusters"),
    ]
    return output_dir, *run_in_parallel(spark, jobs)


def test_fleet_wide_run_matches_reference(spark, runs, small_dir, tmp_path):
    output_dir, result, _ = runs
    reference = build_reference_on_prepared(small_dir, tmp_path)
    expected = collect_for_cabinets(reference.recommendations, reference.served)
    assert collect_sorted_rows(result.recommendations) == expected != []

    def read_output(name: str):
        return spark.read.csv(
            f"{output_dir}/fleet/{name}", header=True, escape='"', inferSchema=True
        )

    assert collect_sorted_rows(read_output("recommendations")) == expected
    assert collect_sorted_rows(read_output("top_products")) == collect_for_cabinets(
        reference.merged, reference.served
    )
    skip_reasons = dict(collect_sorted_rows(read_output("skipped_cabinets")))
    assert set(skip_reasons) == set(reference.cabinets) - {row[0] for row in expected}
    assert {
        name for name in skip_reasons if skip_reasons[name] == "revenue too low"
    } == set(reference.cabinets) - set(reference.served)
    assert (
        collect_sorted_rows(read_output("matrix_sparsity"))
        == connect_duckdb(str(tmp_path)).sql(sql.MATRIX_SPARSITY).fetchall()
    )


def test_each_cluster_is_processed_independently(spark, runs, small_dir, tmp_path):
    output_dir, _, result = runs
    cabinets_by_cluster = defaultdict(list)
    for cabinet, cluster in collect_sorted_rows(
        read_cluster_map(spark, f"{output_dir}/clusters")
    ):
        cabinets_by_cluster[cluster].append(cabinet)
    references = {
        n: build_reference_on_prepared(
            small_dir, tmp_path / str(n), cabinets_by_cluster[n]
        )
        for n in sorted(cabinets_by_cluster)
    }
    for actual_df, step in [
        (result.recommendations, "recommendations"),
        (result.top_products, "merged"),
    ]:
        expected = [
            (n, *row)
            for n, reference in references.items()
            for row in collect_for_cabinets(getattr(reference, step), reference.served)
        ]
        assert collect_sorted_rows(actual_df) == expected != []
    assert (
        len(references) > 1
        and not result.skipped_cabinets.where("reason = 'no cluster'").isEmpty()
    )


def test_orders_map_to_single_offers_or_bundles_or_are_dropped(spark):
    orders = [
        (1, "a"),
        (2, "aa"),
        (None, "ab"),
        (3, "ba"),
        (4, "ab"),
        (5, "abcde"),
        (6, "abcdef"),
    ]
    lines = [
        {"order_id": order_id, "name_clean": name}
        for order_id, names in orders
        for name in names
    ]
    lines += [{"order_id": 7, "name_clean": name, "customer_id": name} for name in "xy"]
    assert collect_sorted_rows(
        offers.interactions(assign_single_cluster(transactions(spark, lines))),
        "order_id",
        "offer",
    ) == [
        (None, "a"),
        (None, "b"),
        (3, "a + b"),
        (4, "a + b"),
        (5, "a + b + c + d + e"),
        (7, "x"),
        (7, "y"),
    ]


def test_popularity_threshold_is_floor_of_quantile(spark):
    interactions_df = spark.createDataFrame(
        [(0, name) for name in "abbcccdddd"], f"{CLUSTER_COLUMN} int, offer string"
    )
    assert collect_sorted_rows(
        offers.select_popular_offers(interactions_df, 0.65), "offer", "threshold"
    ) == [("b", 2), ("c", 2), ("d", 2)]


def test_quotas_round_half_to_even(spark):
    revenue_rows = [
        (0, "Lobby", name, cents)
        for name, cents in zip("abcdef", [400, 350, 250, 9, 9, -5])
    ]
    assortment_df = spark.createDataFrame(
        revenue_rows,
        f"{CLUSTER_COLUMN} int, device_name string, name_clean string, cents bigint",
    )
    ranked_df = assortment.rank_top_and_bottom_products(assortment_df, share=0.5)
    assert collect_sorted_rows(ranked_df, "top_product", "quota", "tail_product") == [
        ("a", 4, "f"),
        ("b", 4, "d"),
        ("c", 2, "e"),
    ]


def test_hybrid_top_five_has_three_item_and_two_content_neighbours(spark):
    columns = [CLUSTER_COLUMN, "name_clean", "item_list", "content_list"]
    neighbours_df = hybrid.hybrid_neighbours(
        spark.createDataFrame([(0, "p", [*"abcde"], [*"vwxyz"])], columns), k=5
    )
    assert [
        name
        for _, name in collect_sorted_rows(neighbours_df, "neighbour_rank", "neighbour")
    ] == [*"abcvw"]


def test_run_limits_and_cleans_up_intermediate_tables(
    spark, tiny_dir, tmp_path, monkeypatch
):
    paths, original = [], scratch.scratch_path
    monkeypatch.setattr(
        scratch,
        "scratch_path",
        lambda *args: paths.append(original(*args)) or paths[-1],
    )
    result = recommend.run(spark, tiny_dir, str(tmp_path))
    assert 0 < sum("/step-" in path for path in paths) <= 16 and not any(
        files.exists(spark, path) for path in paths
    )
    assert result.recommendations.count() > 0


def test_skipped_cabinets_report_each_skip_reason(spark):
    revenues_by_cabinet = {
        "few": [900.0] * 4,
        "even": [5.0] * 60,
        "lonely": [50.0] * 6,
        "unpaid": [0.0] * 6,
        "poor": [-1.0] * 6,
    }
    lines = [
        {"device_name": cabinet, "name_clean": f"item {n:02}", "total_sum_euro": euros}
        for cabinet, revenues in revenues_by_cabinet.items()
        for n, euros in enumerate(revenues)
    ]
    settings = recommend.RecommendSettings(cabinet_share=0.8, min_offers=11)
    assert collect_sorted_rows(
        recommend.recommend(
            transactions(spark, lines), settings=settings
        ).skipped_cabinets
    ) == [
        ("even", "too many slots lost to rounding"),
        ("few", "too few recent products"),
        ("lonely", "too few new offers"),
        ("poor", "revenue too low"),
        ("unpaid", "no recent best sellers with revenue"),
    ]


def test_recent_assortment_window_starts_whole_days_before_last_sale(spark):
    # Eleven full days of sales history give a three-day lookback window, starting at noon on the 9th.
    sales = [
        ("01 00:00", "old"),
        ("09 11:59", "early"),
        ("09 12:00", "cola"),
        ("12 12:00", "cola"),
    ]
    lines_df = transactions(
        spark,
        [
            {"sold_at": f"2022-03-{sale_time}", "name_clean": name}
            for sale_time, name in sales
        ],
    )
    recent_df = assortment.get_recent_assortment(assign_single_cluster(lines_df))
    assert collect_sorted_rows(recent_df, "name_clean", "n_lines", "revenue") == [
        ("cola", 2, 4.0)
    ]

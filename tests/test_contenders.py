"""Test that offer pairs are pruned before writing if large-basket customers cannot move them into the top k."""

from demandlake.operators import copurchase, offers
from demandlake.operators.purchases import assign_single_cluster
from tests.support import collect_sorted_rows, traffic


def test_single_large_basket_does_not_materialize_all_pairs(spark):
    # 300 baskets of 30 offers produce about 230,000 distinct pairs.
    small_baskets = spark.range(9000).selectExpr(
        "string(pmod(hash(id), 1000)) AS offer", "string(id div 30) AS customer_id"
    )
    large_basket = spark.range(500).selectExpr(
        "string(id) AS offer", "'staff' AS customer_id"
    )
    matrix = offers.build_offer_matrix(
        assign_single_cluster(small_baskets.union(large_basket)), quantile=0
    )
    with traffic(spark) as metrics:
        actual = collect_sorted_rows(
            copurchase.nearest_offers(matrix, depth=3, max_basket=100)
        )
    assert actual == collect_sorted_rows(
        copurchase.nearest_offers(matrix, depth=3, max_basket=500)
    )
    assert 0 < metrics["rows_written"] < 100_000

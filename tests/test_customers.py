"""Test customer recommendations against hand-computed results."""

from demandlake.plans.customers import recommend_to_customers
from demandlake.scratch import materialize
from tests.support import collect_sorted_rows, traffic, transactions


def test_offers_are_ordered_by_votes_rank_and_name_and_include_an_unpurchased_product(
    spark,
):
    purchases = [
        ("ann", "tea"),
        ("ann", "tea"),
        ("ann", "bun"),
        ("ann", "fish + chips"),
        ("bo", "lonely"),
        ("cy", "bun"),
    ]
    lines = transactions(
        spark,
        [{"customer_id": customer, "name_clean": name} for customer, name in purchases],
    )
    neighbour_lists = {
        "tea": ["bun", "jam", "bun + tea", "fish + chips", "cake"],
        "bun": ["tea", "egg + tea", "oil", "pie", "cake"],
    }
    ranked = [
        (name, offer, rank)
        for name, offers in neighbour_lists.items()
        for rank, offer in enumerate(offers, 1)
    ]
    neighbours = materialize(
        spark.createDataFrame(
            ranked, "name_clean string, neighbour string, neighbour_rank int"
        )
    )
    assert collect_sorted_rows(recommend_to_customers(lines, neighbours, 4)) == [
        ("ann", 1, "cake", 2, 5, "bun"),
        ("ann", 2, "egg + tea", 1, 2, "bun"),
        ("ann", 3, "jam", 1, 2, "tea"),
        ("ann", 4, "oil", 1, 3, "bun"),
        *(
            ("cy", rank, offer, 1, rank, "bun")
            for rank, offer in enumerate(neighbour_lists["bun"][:4], 1)
        ),
    ]


def test_candidates_are_not_shuffled_and_max_basket_does_not_change_results(spark):
    lines = spark.range(20_000).selectExpr(
        "string(id % 2000) AS customer_id", "md5(string(id % 97)) AS name_clean"
    )
    offer_expr = "concat_ws(' + ', md5(string(id div 10 + id % 10)), if(id % 2 = 0, md5(string(id % 89)), NULL))"
    columns = [
        "md5(string(id div 10)) AS name_clean",
        f"{offer_expr} AS neighbour",
        "int(id % 10 + 1) AS neighbour_rank",
    ]
    neighbours = materialize(spark.range(900).selectExpr(*columns))
    lines = materialize(lines.where("pmod(hash(customer_id, name_clean), 10) > 0"))
    with traffic(spark) as metrics:
        recommendations = collect_sorted_rows(recommend_to_customers(lines, neighbours))
    assert 0 < metrics["shuffled"] < 100 * 20_000
    assert len(recommendations) == 20_000 and recommendations == collect_sorted_rows(
        recommend_to_customers(lines, neighbours, max_basket=9)
    )

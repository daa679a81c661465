"""Backtest how well each neighbour method predicts the new products that customers buy in a later hold-out period."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.functions.calendar import date_literal
from demandlake.functions.exact import as_fraction
from demandlake.operators import hybrid
from demandlake.operators.breadth import split_by_customer_size
from demandlake.operators.copurchase import MAX_BASKET, cosine, nearest_offers
from demandlake.operators.joins import add_lookups, join_lookup
from demandlake.operators.offers import offer_products
from demandlake.operators.series import TRAIN_SHARE
from demandlake.plans.recommend import Recommender
from demandlake.scratch import materialize
from demandlake.session import run_in_parallel

METHODS = ("jaccard", "cosine", "content", "hybrid")


def _is_in_training_period(lines: DataFrame, train_share: float) -> Column:
    """Return a predicate for the first ``train_share`` of the calendar days spanned by ``lines``, rounded down."""
    day = F.to_date("sold_at")
    first_day, last_day = lines.agg(F.min(day), F.max(day)).first()
    return day < date_literal(
        first_day
        and first_day
        + timedelta(int(as_fraction(train_share) * ((last_day - first_day).days + 1)))
    )


def _build_suggestions(recommender: Recommender, k: int) -> DataFrame:
    """Return the ``suggested`` names per ``method`` and product: each neighbour and, for bundles, their products."""
    matrix = recommender.matrix
    jaccard_neighbours, cosine_neighbours, content_neighbours = run_in_parallel(
        matrix.cells.sparkSession,
        [
            lambda: materialize(nearest_offers(matrix, k)),
            lambda: nearest_offers(matrix, k, cosine),
            lambda: materialize(recommender.content.nearest_products(k)),
        ],
    )
    hybrid_neighbours = hybrid.hybrid_neighbours(
        recommender.as_lists(jaccard_neighbours, content_neighbours), k
    )
    suggested_names = F.explode(
        F.array_append(offer_products("neighbour"), F.col("neighbour"))
    ).alias("suggested")
    method_suggestions = [
        neighbours.withColumnRenamed("offer", "name_clean").select(
            F.lit(method).alias("method"), "name_clean", suggested_names
        )
        for method, neighbours in zip(
            METHODS,
            (
                jaccard_neighbours,
                cosine_neighbours,
                content_neighbours,
                hybrid_neighbours,
            ),
        )
    ]
    return materialize(reduce(DataFrame.union, method_suggestions).distinct())


def find_hit_cases(
    cases: DataFrame,
    suggestions: DataFrame,
    new_purchases: DataFrame,
    max_basket: int = MAX_BASKET,
) -> DataFrame:
    """Return one row per ``method`` and case where a ``suggested`` product is among the customer's ``new_purchases``.

    Suggestions and purchases are compared as arrays to avoid exploding each case by its suggestions. Only customers
    with more than ``max_basket`` new products use a row-level join, which distributes their cases across tasks.
    """
    case_keys = ["method", "customer_id", "name_clean"]
    small_baskets, large_baskets = split_by_customer_size(new_purchases, max_basket)
    purchase_lists = materialize(
        small_baskets.groupBy("customer_id").agg(
            F.collect_list("suggested").alias("tried")
        )
    )
    per_method = suggestions.groupBy("name_clean", "method").agg(
        F.collect_list("suggested").alias("names")
    )
    suggestion_lists = materialize(
        per_method.groupBy("name_clean").agg(
            F.expr("collect_list(struct(method, names)) AS lists")
        )
    )
    hits = (
        add_lookups(cases, [purchase_lists, suggestion_lists])
        .select(
            "*",
            F.inline(
                F.filter("lists", lambda x: F.arrays_overlap(x["names"], "tried"))
            ),
        )
        .select(*case_keys)
    )
    if large_baskets is None:
        return hits
    large_basket_cases = join_lookup(
        cases, large_baskets.select("customer_id").distinct(), ["customer_id"], "semi"
    )
    candidates = join_lookup(
        large_basket_cases, suggestions, ["name_clean"], costly=True
    )
    return hits.union(
        candidates.join(large_baskets, ["customer_id", "suggested"], "semi")
        .select(*case_keys)
        .distinct()
    )


def compute_hit_rates(
    lines: DataFrame,
    stop_words: DataFrame | None = None,
    train_share: float = TRAIN_SHARE,
    k: int = hybrid.LIST_LENGTH,
) -> DataFrame:
    """Compute each method's hit rate, with neighbours fitted on the training period of one cluster's named purchases.

    A case is a product bought in the training period by a customer who later bought a product new to them. It is
    covered if the product has a neighbour, and a hit if a neighbour suggests one of the customer's new purchases.
    """
    lines = lines.where("sold_at IS NOT NULL")
    is_train = _is_in_training_period(lines, train_share)
    suggestions = _build_suggestions(Recommender(lines.where(is_train), stop_words), k)
    purchases = materialize(
        lines.groupBy("customer_id", "name_clean").agg(
            F.bool_or(is_train).alias("known")
        )
    )
    new_purchases = purchases.where("NOT known").selectExpr(
        "customer_id", "name_clean AS suggested"
    )
    cases = materialize(
        join_lookup(
            purchases.where("known"),
            new_purchases.select("customer_id").distinct(),
            ["customer_id"],
        )
    )

    cases_per_product = cases.groupBy("name_clean").count()
    covered = (
        suggestions.select("method", "name_clean")
        .distinct()
        .join(cases_per_product, "name_clean")
    )
    partial_counts = [
        lines.sparkSession.range(1).select(
            F.explode(F.lit(list(METHODS))), F.lit(0), F.lit(0)
        ),
        covered.select("method", "count", F.lit(0)),
        find_hit_cases(cases, suggestions, new_purchases).select(
            "method", F.lit(0), F.lit(1)
        ),
    ]
    n_cases = F.lit(cases.count()).cast("bigint")
    return (
        reduce(DataFrame.union, partial_counts)
        .toDF("method", "covered", "hits")
        .groupBy("method")
        .agg(
            n_cases.alias("n_cases"),
            F.sum("covered").alias("n_covered"),
            F.sum("hits").alias("n_hits"),
        )
        .withColumn("hit_rate", F.try_divide("n_hits", "n_cases"))
    )

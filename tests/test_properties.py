"""Property-based tests of operators against brute force. Each example batches many groups to amortize Spark overhead."""

import math
from collections import Counter
from datetime import timedelta
from fractions import Fraction

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from demandlake.operators import offers, products, series
from demandlake.operators.purchases import CLUSTER_COLUMN
from tests.support import at, day, collect_sorted_rows, transactions

few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


def groups_strategy(element):
    return st.lists(
        st.lists(element, min_size=1, max_size=12), min_size=25, max_size=25
    )


def quantile(values: list, q: Fraction) -> Fraction:
    sorted_values = sorted(values)
    position = q * (len(values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower + (upper - lower) * (position % 1)


@few_examples
@given(groups=groups_strategy(st.tuples(st.integers(-20, 3), st.integers(-2, 3))))
def test_daily_demand_fills_gaps_and_preserves_units(spark, groups):
    sunday = at("2022-03-06 23:59:59")
    lines = [
        {
            "barcode": f"{n:02}",
            "sold_at": sunday + timedelta(offset),
            "total_count": units,
        }
        for n, sales in enumerate(groups)
        for offset, units in sales
    ]
    expected = [
        (
            f"{n:02}",
            sunday.date() + timedelta(offset),
            sum(units for sale_offset, units in sales if sale_offset == offset),
        )
        for n, sales in enumerate(groups)
        for offset in range(min(sales)[0], 1)
    ]
    filled_df = series.build_daily_demand(
        transactions(spark, lines), as_of=day("2022-03-09")
    )
    assert collect_sorted_rows(filled_df, "barcode", "sale_day", "units") == expected


@few_examples
@given(
    groups=groups_strategy(st.integers(1, 30)), percent=st.sampled_from([65, 80, 100])
)
def test_popularity_thresholds_are_exact(spark, groups, percent):
    rows = [
        (n, str(offer))
        for n, counts in enumerate(groups)
        for offer in Counter(dict(enumerate(counts))).elements()
    ]
    popular_df = offers.select_popular_offers(
        spark.createDataFrame(rows, f"{CLUSTER_COLUMN} int, offer string"),
        percent / 100,
    )
    expected = [
        (n, math.floor(quantile(counts, Fraction(percent, 100))))
        for n, counts in enumerate(groups)
    ]
    assert (
        collect_sorted_rows(popular_df.select(CLUSTER_COLUMN, "threshold").distinct())
        == expected
    )


@few_examples
@given(
    groups=groups_strategy(
        st.lists(st.sampled_from([10, 20, 30, 70]), min_size=1, max_size=3)
    )
)
def test_price_labels_are_unaffected_by_floating_point_error(spark, groups):
    rows, expected = [], []
    for n, catalogue in enumerate(groups):
        rows += [
            (n, f"{name:02}", cents / 100, 1)
            for name, prices in enumerate(catalogue)
            for cents in prices
        ]
        means = [Fraction(sum(prices), len(prices)) for prices in catalogue]
        bin_edges = [quantile(means, Fraction(tercile, 3)) for tercile in (1, 2)]
        expected += [
            ("low", "medium", "high")[sum(mean > edge for edge in bin_edges)]
            for mean in means
        ]
    lines_df = spark.createDataFrame(
        rows,
        f"{CLUSTER_COLUMN} int, name_clean string, price_euro double, order_id bigint",
    )
    labelled_rows = collect_sorted_rows(
        products.assign_tercile_labels(lines_df),
        CLUSTER_COLUMN,
        "name_clean",
        "price_label",
    )
    assert [label for *_, label in labelled_rows] == expected

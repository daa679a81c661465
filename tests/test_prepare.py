import random
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from demandlake.operators import cabinets
from demandlake.operators.guards import (
    DataQualityError,
    require_same_total,
    require_unique,
)
from demandlake.operators.name_history import (
    N_JOIN_BUCKETS,
    Span,
    build_history_with_line_counts,
    explode_to_join_buckets,
    build_name_history,
    resolve_overlapping_spans,
)
from demandlake.operators.prepare import audit_name_rules, prepare_transactions
from tests.support import day, collect_sorted_rows, table, transactions


def make_device_name_rules(spark, *spans):
    columns = ("from_date", "until_date", "device_name")
    rows = [
        dict(zip(columns, (day(start), day(end), name))) for start, end, name in spans
    ]
    return table(
        spark,
        "device_name_rules",
        [{"rule_no": n, "device_id": "unit-1", **r} for n, r in enumerate(rows)],
    )


@pytest.fixture(scope="module")
def march(spark):
    return transactions(
        spark, [{"sold_at": f"2022-03-0{n} 10:00:00"} for n in range(1, 7)]
    )


def test_rule_bounds_are_inclusive_and_later_rule_takes_precedence(spark, march):
    overlapping_rules = make_device_name_rules(
        spark,
        ("2022-03-02", "2022-03-04", "First"),
        ("2022-03-04", "2022-03-05", "Second"),
    )
    names = [
        name
        for _, name in collect_sorted_rows(
            prepare_transactions(march, overlapping_rules), "line_id", "device_name"
        )
    ]
    assert names == [
        f"{name}-Northland"
        for name in ("Lobby", "First", "First", "Second", "Second", "Lobby")
    ]


def test_audit_handles_unbounded_reversed_and_no_op_rules(spark, march):
    spans = [
        ("0001-01-01", "9999-12-31", "Endless"),
        ("2022-03-05", "2022-03-01", "Reversed"),
        ("2022-03-06", "2022-04-01", "Lobby"),
    ]
    audit_df = audit_name_rules(march, make_device_name_rules(spark, *spans)).drop(
        "device_id"
    )
    assert collect_sorted_rows(audit_df) == [(0, 6, 5, 5), (1, 0, 0, 0), (2, 1, 1, 0)]


def resolve_spans_by_day(spans: list[Span]) -> list[Span]:
    span_by_day = {
        n: span
        for span in sorted(spans, key=lambda s: s.rule_no)
        for n in range(span.first, span.last + 1)
    }
    runs = groupby(
        enumerate(sorted(span_by_day)),
        lambda item: (item[1] - item[0], span_by_day[item[1]]),
    )
    segments = [(span, [n for _, n in run]) for (_, span), run in runs]
    return [span._replace(first=days[0], last=days[-1]) for span, days in segments]


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 8))))
def test_sweep_line_matches_brute_force_resolution(extents):
    spans = [
        Span("unit", first, first + length, n, "same name")
        for n, (first, length) in enumerate(extents)
    ]
    assert list(resolve_overlapping_spans(sorted(spans))) == resolve_spans_by_day(spans)


def test_name_history_merges_device_rules_across_partitions(spark):
    rng = random.Random(3)
    starts = [(rng.choice("aaab"), rng.randrange(3000)) for _ in range(600)]
    spans = [
        Span(device_id, first, first + rng.randrange(-5, 60), n, str(n % 3))
        for n, (device_id, first) in enumerate(starts)
    ]
    date_exprs = [
        "date_from_unix_date(int(first)) AS from_date",
        "date_from_unix_date(int(last)) AS until_date",
    ]
    history_df = build_name_history(
        spark.createDataFrame(spans).selectExpr("*", "name AS device_name", *date_exprs)
    )
    actual_df = history_df.selectExpr(
        "device_id",
        "unix_date(valid_from)",
        "unix_date(valid_until)",
        "rule_no",
        "device_name",
    )
    expected_a, expected_b = (
        resolve_spans_by_day([span for span in spans if span.device_id == device_id])
        for device_id in "ab"
    )
    assert collect_sorted_rows(actual_df, "*") == expected_a + expected_b


def test_split_open_ended_rule_has_bounded_bucket_fanout(
    spark, march, nothing_fits_a_broadcast
):
    rules_df = make_device_name_rules(
        spark, ("2020-01-01", "9999-12-31", "Old"), ("2022-03-02", "2022-03-03", "New")
    )
    sales_df = march.union(
        transactions(
            spark, [{"sold_at": "9999-12-31"}, {"sold_at": None}, {"device_id": None}]
        )
    )
    assert collect_sorted_rows(
        build_history_with_line_counts(sales_df, rules_df),
        "valid_from",
        "valid_until",
        "device_name",
        "n_lines",
    ) == [
        (day("2020-01-01"), day("2022-03-01"), "Old", 1),
        (day("2022-03-02"), day("2022-03-03"), "New", 2),
        (day("2022-03-04"), day("9999-12-31"), "Old", 4),
    ]
    assert (
        explode_to_join_buckets(build_name_history(rules_df)).count()
        == 2 * N_JOIN_BUCKETS + 1
    )


def test_prepare_filters_by_start_date_and_organization_and_handles_nulls(spark):
    lines_df = transactions(
        spark,
        [
            {"device_name": None},
            {"new_location": None},
            {"organization_id": "org-2"},
            {"sold_at": "2022-02-28 23:00:00"},
            {"sold_at": None},
        ],
    )
    prepared_df = prepare_transactions(
        lines_df,
        make_device_name_rules(spark, ("2022-01-01", "2022-12-31", "Hall")),
        day("2022-03-01"),
        ["org-1"],
    )
    assert collect_sorted_rows(prepared_df, "line_id", "device_name", "week_w") == [
        (1, "Hall-Northland", "09"),
        (2, None, "09"),
    ]


def test_guards_reject_duplicates_and_changed_totals(march):
    assert require_unique(march) is march
    with pytest.raises(DataQualityError, match="duplicate"):
        require_unique(march.union(march.limit(1)))
    with pytest.raises(DataQualityError, match="changed by -1"):
        require_same_total(march, march.where("line_id > 1"), "total_count")


def test_cabinet_ties_break_by_name_and_mean_is_exact(spark):
    amounts = [
        ("B", 0.1),
        ("B", 0.2),
        ("A", 0.3),
        ("C", 0.3),
        ("D", 0.3),
        ("E", 0.3),
        ("E", None),
    ]
    lines_df = transactions(
        spark,
        [{"device_name": name, "total_sum_euro": amount} for name, amount in amounts],
    )
    summary_df = cabinets.summarize_sales(lines_df, ["device_name"])
    assert collect_sorted_rows(cabinets.top_cabinets(summary_df)) == [("A", 0.3, 1)]
    assert cabinets.top_cabinets(summary_df.where("device_name < 'E'")).isEmpty()
    assert cabinets.select_cabinets_above_mean(summary_df).count() == 5


def test_directory_uses_first_product_name_and_latest_organization(spark):
    lines = [
        {"sold_at": "2022-01-01", "product_name": None},
        {"sold_at": "2022-01-02", "product_name": "A later line"},
        {"sold_at": "2022-01-02", "product_name": "Old name", "line_id": -(2**63)},
        {"sold_at": "2022-01-03", "product_name": "New name"},
        {"sold_at": "2022-01-04", "barcode": None, "organization_id": "org-2"},
        {"sold_at": "2022-01-05", "organization_id": None},
    ]
    summary_df = cabinets.summarize_sales(
        transactions(spark, lines), cabinets.DIRECTORY_KEYS
    )
    assert collect_sorted_rows(cabinets.build_series_directory(summary_df)) == [
        ("Lobby", "001", "Old name", "org-2")
    ]

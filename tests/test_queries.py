"""Compare built-in queries with their reference SQL on typical and dirty data, and run them on empty tables."""

import pytest

from tests.support import (
    all_queries,
    assert_matches_sql,
    write_dirty_copy,
    submit_selected_cases,
    write_tables,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, (_, sql) in QUERIES.items() if sql]

# Expected row counts for queries that return rows even when there are no transactions.
SUMMARY_ROW_COUNTS = {
    "matrix_sparsity": 1,
    "forecast_run_log": 1,
    "cluster_count_comparison": 8,
    "recommender_backtest_job": 4,
}


def _compare_all(request, spark, data_dir: str) -> dict:
    def check_query(name: str) -> None:
        query, sql = QUERIES[name]
        assert_matches_sql(query(spark, data_dir), data_dir, sql)

    return submit_selected_cases(request, "name", check_query)


@pytest.fixture(scope="module")
def on_ordinary_tables(request, spark, small_dir):
    return _compare_all(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, tiny_dir, tmp_path_factory):
    return _compare_all(
        request, spark, write_dirty_copy(tiny_dir, tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return submit_selected_cases(
        request, "name", lambda name: QUERIES[name][0](spark, data_dir).collect()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql(name, on_ordinary_tables):
    on_ordinary_tables[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_with_nulls_duplicates_and_hot_keys(
    name, on_awkward_tables
):
    on_awkward_tables[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(name, on_empty_tables):
    assert len(on_empty_tables[name].result()) == SUMMARY_ROW_COUNTS.get(name, 0)

"""Test the utilities that distribute skewed groups and large lookup tables across partitions."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from demandlake import files, scratch
from demandlake.operators.joins import join_lookup
from demandlake.operators.purchases import filter_valid_purchases
from demandlake.operators.ranking import number_rows
from demandlake.queries import demand, ingest, recommender
from demandlake.scratch import materialize
from demandlake.session import run_in_parallel
from tests.support import (
    all_queries,
    assert_matches_sql,
    write_dirty_copy,
    make_order_lines,
    collect_sorted_rows,
    write_tables,
)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where 50% of rows have key 0 and 10% have a null key."""
    return spark.range(0, 4000, 1, 8).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 > 1 THEN id END AS k"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return materialize(spark.range(2000).selectExpr("int(id) AS k", "id * 10 AS fact"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(
    skewed, lookup, how, nothing_fits_a_broadcast, capsys
):
    salted_df = join_lookup(skewed, lookup, ["k"], how)
    assert "_salt" in get_query_plan(salted_df, capsys)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(lookup, "k", how)
    )


def test_salting_spreads_hot_key_across_partitions(spark, nothing_fits_a_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    hot_key_df = session.range(0, 4000, 1, 16).selectExpr("id div 4000 AS k")
    joined_df = join_lookup(
        hot_key_df, materialize(session.range(10).selectExpr("id AS k")), ["k"]
    )
    rows_per_partition = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert (
        rows_per_partition.total() == 4000 and max(rows_per_partition.values()) < 2000
    )


def test_small_materialized_lookup_is_broadcast(skewed, lookup, capsys):
    plan = get_query_plan(join_lookup(skewed, lookup, ["k"]), capsys)
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_queries_match_reference_sql_without_broadcast_joins(
    spark, tiny_dir, tmp_path, nothing_fits_a_broadcast
):
    data_dir = write_dirty_copy(tiny_dir, tmp_path)
    queries = all_queries()

    def make_check(name: str):
        query, sql = queries[name]
        return lambda: assert_matches_sql(query(spark, data_dir), data_dir, sql)

    names = [
        "price_revenue_job",
        "hybrid_neighbours",
        "cluster_features_encoded",
        "merge_export_corrections",
    ]
    run_in_parallel(spark, map(make_check, names))


def test_rows_are_numbered_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", "b", None]), rng.randrange(5), n)
        for n in range(1500)
    ]
    df = session.createDataFrame(rows, "g string, v int, n int")
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))

    numbered_df = number_rows(df, [F.desc("v"), "n"])
    assert collect_sorted_rows(numbered_df, "position", "n", "n_rows") == [
        (position, row[2], 1500) for position, row in enumerate(sorted_rows)
    ]

    groups = {
        group: [n for g, _, n in sorted_rows if g == group]
        for group in ("hot", "a", "b", None)
    }
    expected = sorted(
        (n, position, len(members))
        for members in groups.values()
        for position, n in enumerate(members)
    )
    assert (
        collect_sorted_rows(
            number_rows(df, [F.desc("v"), "n"], ["g"]), "n", "position", "n_rows"
        )
        == expected
    )


def test_scratch_path_uses_checkpoint_dir(spark, tmp_path):
    conf = {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}
    session = SimpleNamespace(
        conf=conf, sparkContext=spark.sparkContext, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert scratch.scratch_path(session, "step").startswith(f"{tmp_path}/")


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch.short_lived_scratch(spark):
        [scoped_df] = run_in_parallel(spark, [lambda: materialize(spark.range(3))])
        paths = scoped_df.inputFiles()
        assert scoped_df.count() == 3
    assert outer_df.count() == 3 and not any(
        files.exists(spark, path) for path in paths
    )


def test_checkpoint_chain_retains_only_latest_checkpoint(spark):
    chain = scratch.CheckpointChain(spark)
    intermediate_dfs = []

    def duplicate_rows(df):
        intermediate_dfs.append(materialize(df.union(df)))
        return intermediate_dfs[-1]

    first_df = chain.store(lambda: duplicate_rows(spark.range(3)))
    last_df = chain.store(lambda: duplicate_rows(first_df))
    assert last_df.count() == 12
    assert not any(
        files.exists(spark, path)
        for df in (first_df, *intermediate_dfs)
        for path in df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(cluster_session, "step")


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    assert "GreaterThanOrEqual(sale_date,2021-06-01)" in get_query_plan(
        ingest.prepare_transactions(spark, tiny_dir), capsys
    )
    assert "EqualTo(order_status,DONE)" in get_query_plan(
        recommender.order_baskets(spark, tiny_dir), capsys
    )
    read_schema = "ReadSchema: struct<sold_at:timestamp_ntz,device_name:string,barcode:string,total_count:int>"
    assert read_schema in get_query_plan(
        demand.chronological_split(spark, tiny_dir), capsys
    )


def test_downstream_filters_are_pushed_down_through_salted_join(
    spark, tmp_path, nothing_fits_a_broadcast, capsys
):
    data_dir = write_tables(tmp_path, cabinet_transactions=make_order_lines([{}] * 50))
    plan = get_query_plan(
        filter_valid_purchases(ingest.prepare_transactions(spark, data_dir)), capsys
    )
    assert "_salt" in plan and re.search(
        r"PushedFilters: .*EqualTo\(order_status,DONE\)", plan
    )

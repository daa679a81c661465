"""Live tables must end up as one pass over all rows would, whatever the batches, order and restarts."""

import os
import random
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from demandlake.queries import live_sql
from demandlake.sources import stored_table
from demandlake.sources.stored_table import Load
from demandlake.sources.tables import read_table
from demandlake.streaming.bundles import BundleCounts
from demandlake.streaming.demand import DailyDemand, HourlyDemand
from demandlake.streaming.lines import PreparedLines
from demandlake.streaming.monitor import ForecastMonitor
from demandlake.streaming.prices import PriceShares
from tests.support import (
    assert_matches_sql,
    write_dirty_copy,
    collect_sorted_rows,
    submit_selected_cases,
    transactions,
)

# Per live table: the static table that it needs, the stored table that it commits last, and its SQL.
LIVE_TABLES = {
    PreparedLines: ("device_name_rules", "lines", live_sql.STREAM_PREPARED_LINES),
    HourlyDemand: (None, "hours", live_sql.STREAM_HOURLY_DEMAND),
    DailyDemand: (None, "days", live_sql.DAILY_DEMAND_REFRESH),
    BundleCounts: (None, "orders", live_sql.STREAM_BUNDLE_COUNTS),
    PriceShares: (None, "arms", live_sql.STREAM_PRICE_SHARES),
    ForecastMonitor: ("forecast_log", "weeks", live_sql.STREAM_FORECAST_MONITOR),
}


@pytest.fixture(scope="module")
def after_two_crashes(request, spark, tiny_dir, tmp_path_factory):
    data_dir = write_dirty_copy(tiny_dir, tmp_path_factory.mktemp("awkward"))
    lines = pq.read_table(f"{data_dir}/cabinet_transactions.parquet")
    shuffled = random.Random(5).sample(range(lines.num_rows), lines.num_rows)
    root = tmp_path_factory.mktemp("live")
    move = stored_table.files.move
    crashes = {}

    def crashing_move(session, source, target):
        moment = crashes.pop(target.split("/_versions/")[0], None)
        if moment != "before commit":
            move(session, source, target)
        if moment:
            raise InterruptedError(moment)

    def run(kind) -> None:
        static, last_table, sql = LIVE_TABLES[kind]
        folder = f"{root}/{kind.__name__}"
        landing = f"{root}/{kind.__name__}-landing"
        os.makedirs(landing)

        def restart():
            return kind(
                spark,
                folder,
                *([read_table(spark, data_dir, static)] if static else []),
            )

        for number, moment in enumerate(["after commit", "before commit", None]):
            pq.write_table(
                lines.take(shuffled[number::3]), f"{landing}/{number}.parquet"
            )
            table = restart()
            if moment:
                crashes[f"{folder}/{last_table}"] = moment
                with pytest.raises(StreamingQueryException, match=moment):
                    table.catch_up(landing, files_per_batch=1)
        assert_matches_sql(table.catch_up(landing, files_per_batch=1), data_dir, sql)

    with mock.patch.object(stored_table.files, "move", crashing_move):
        yield submit_selected_cases(request, "kind", run)


@pytest.mark.parametrize("kind", LIVE_TABLES)
def test_shuffled_batches_and_crashes_change_nothing(kind, after_two_crashes):
    after_two_crashes[kind].result()


def test_a_load_counts_once_and_only_adds_to_its_own_months(spark, tmp_path):
    table = DailyDemand(spark, str(tmp_path))
    table.apply(
        transactions(spark, [{"sold_at": "2022-01-05"}, {"sold_at": "2022-03-05"}]),
        Load("first"),
    )
    before = set(table.read().inputFiles())
    for _ in range(2):
        table.apply(
            transactions(spark, [{"sold_at": "2022-03-05", "total_count": 4}]),
            Load("late"),
        )
    assert collect_sorted_rows(table.read(), "units", "n_lines") == [(1, 1), (5, 2)]
    after = set(table.read().inputFiles())
    assert before < after and {path.split("/")[-2] for path in after - before} == {
        "part=20220301"
    }
    with pytest.raises(ValueError, match="stored by month, not by day"):
        DailyDemand(spark, str(tmp_path), period="day").read()


def test_a_part_with_many_appends_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_APPENDS", 2)
    table = stored_table.StoredTable(
        spark, str(tmp_path), "id bigint", stored_table.partition_by_hash("id", 1)
    )
    for number in range(3):
        table.append(Load("till", number), spark.range(number, number + 1))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    assert len(table.read().inputFiles()) == 1 and len(table.unused_folders()) == 2


def test_a_late_line_moves_its_order_to_the_larger_bundle_or_out(spark, tmp_path):
    table = BundleCounts(spark, str(tmp_path))
    for number, (names, expected) in enumerate(
        [("ba", [("a + b", 1)]), ("ac", [("a + b + c", 1)]), ("def", [])]
    ):
        table.apply(
            transactions(
                spark, [{"order_id": 1, "name_clean": name} for name in names]
            ),
            Load("till", number),
        )
        assert collect_sorted_rows(table.read()) == expected


def total_parquet_bytes(folder) -> int:
    return sum(path.stat().st_size for path in folder.rglob("*.parquet"))


@pytest.mark.parametrize("kind", [HourlyDemand, DailyDemand, PriceShares, BundleCounts])
def test_small_batches_write_little_to_a_large_table_even_when_they_compact_it(
    kind, spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_APPENDS", 3)
    table = kind(spark, str(tmp_path))
    numbers = F.explode(F.sequence(F.lit(100), F.lit(40_000)))
    distinct = dict.fromkeys(
        ["barcode", "product_name", "name_clean"],
        F.md5(F.col("line_id").cast("string")),
    )
    many = transactions(spark, [{}]).withColumn("line_id", numbers)
    table.apply(
        many.withColumns({**distinct, "order_id": F.expr("line_id div 2")}),
        Load("till", 0),
    )
    size = total_parquet_bytes(tmp_path)
    n_rows = table.read().count()
    for number in range(1, 4):
        order = [
            {"order_id": number, "name_clean": name, "price": price}
            for name, price in (("a", 1.0), ("b", 2.0))
        ]
        table.apply(transactions(spark, order), Load("till", number))
    assert (
        size > 1_000_000
        and total_parquet_bytes(tmp_path) - size < 10_000
        and table.read().count() > n_rows
    )


def test_late_sales_and_refunds_correct_their_week_without_rewriting_the_fleet(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_APPENDS", 3)
    log = spark.range(40_000).selectExpr(
        "id AS forecast_id",
        "timestamp_ntz'2022-03-01 00:00:00' AS issued_at",
        "'RF' AS model_name",
        "if(id = 0, 'lobby', md5(string(id))) AS device_name",
        "'soup' AS barcode",
        "date'2022-03-05' AS target_date",
        "2.5D AS predicted_units",
    )
    table = ForecastMonitor(spark, str(tmp_path), log)
    size = total_parquet_bytes(tmp_path)
    line = {"device_name": "lobby", "barcode": "soup", "sold_at": "2022-03-05"}
    for number, (units, expected) in enumerate(
        [(1, (1, 1.5)), (6, (7, 4.5)), (-4, (3, 0.5)), (-3, (0, 2.5))]
    ):
        table.apply(
            transactions(spark, [{**line, "total_count": units}]), Load("till", number)
        )
        assert collect_sorted_rows(
            table.read().where("device_name = 'lobby'"),
            "actual_units",
            "absolute_error",
        ) == [expected]
    assert (
        size > 1_000_000
        and total_parquet_bytes(tmp_path) - size < 20_000
        and table.read().count() == 40_000
    )

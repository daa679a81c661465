import pytest

from demandlake.cli import COMMANDS, main
from demandlake.queries.cabinets_sql import TOP_CABINETS
from demandlake.queries.live_sql import STREAM_PRICE_SHARES
from demandlake.sources.tables import read_transactions
from demandlake.streaming.prices import PriceShares
from tests.support import assert_matches_sql, at, day, collect_sorted_rows


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "the folder for the results" in capsys.readouterr().out


def test_invalid_options_fail_before_spark_starts(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["forecast", "in", "out", "--grain", "H"])
    assert "not by 'H'" in capsys.readouterr().err


def test_price_command_accepts_custom_columns(spark, small_dir, tmp_path):
    options = "--product-column name_clean --price-column price_euro --start-date 2021-09-01 --method thompson"
    main(["price", small_dir, str(tmp_path), *options.split()], spark)
    prices = spark.read.csv(f"{tmp_path}/prices", header=True, escape='"').toPandas()
    assert (
        len(prices) > 0
        and "picks" in prices
        and prices.product_name.str.islower().all()
    )


def test_follow_command_streams_from_landing_directory(spark, tiny_dir, tmp_path):
    landing_dir = f"{tmp_path}/landing"
    output_dir = f"{tmp_path}/live"
    read_transactions(spark, tiny_dir).write.parquet(landing_dir)
    main(
        ["follow", tiny_dir, output_dir, "--table", "prices", "--landing", landing_dir],
        spark,
    )
    assert_matches_sql(
        PriceShares(spark, output_dir).read(), tiny_dir, STREAM_PRICE_SHARES
    )


def test_query_command_runs_named_query(spark, tiny_dir, tmp_path):
    main(["query", tiny_dir, f"{tmp_path}/top", "--name", "top_cabinets"], spark)
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/top"), tiny_dir, TOP_CABINETS)


def test_import_sheet_command_loads_sales_csv(spark, tmp_path):
    csv_path = tmp_path / "sales.csv"
    csv_path.write_text(
        'note,TotalCount,Timestamp,barcode,name\nx,2.0,2022-03-06 12:00:00,007,"6"" sub"\n'
        + ",,,,\n"
    )
    main(["import-sheet", str(csv_path), str(tmp_path)], spark)
    imported = read_transactions(spark, str(tmp_path))
    assert collect_sorted_rows(
        imported,
        "total_count",
        "sold_at",
        "sale_date",
        "barcode",
        "product_name",
        "price",
    ) == [
        (None,) * 6,
        (2, at("2022-03-06 12:00:00"), day("2022-03-06"), "007", '6" sub', None),
    ]
    assert (
        imported.dropna(subset=["received_at"]).select("line_id").distinct().count()
        == 2
    )

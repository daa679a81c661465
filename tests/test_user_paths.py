"""End-to-end tests: from a single sales sheet to a stocking plan, and from ingested corrections to a new forecast."""

import pandas as pd
import pytest

from demandlake import scratch
from demandlake.cli import SourceOverrides, main
from demandlake.plans import retraining, stocking
from demandlake.plans.forecast import ForecastSettings
from demandlake.plans.inputs import load_prepared_transactions
from demandlake.queries import ingest, ingest_sql
from demandlake.queries.cabinets_sql import forecastable_cabinets_sql
from demandlake.schemas import SERIES_KEYS
from demandlake.session import run_in_parallel
from demandlake.sources.stored_table import Load, read_stored_table
from demandlake.sources.tables import CSV_OPTIONS, read_transactions
from demandlake.streaming.lines import PreparedLines
from tests.support import (
    connect_duckdb,
    collect_sorted_rows,
    transactions,
    write_tables,
)
from tests.test_forecast import SCREENED_DAYS_SQL, query_to_pandas
from tests.test_recommend import build_reference_on_prepared, collect_for_cabinets

FAST_FORECAST_SETTINGS = ForecastSettings(models=["RF"], forest_trees=5)
SELECTED_DAYS_SQL = ingest_sql.with_prepared_transactions(
    f"SELECT * FROM ({SCREENED_DAYS_SQL}) SEMI JOIN ({forecastable_cabinets_sql(30)}) USING (device_name)"
)


def test_forecast_recommend_and_plan_require_only_a_sales_sheet(
    spark, tiny_dir, tmp_path
):
    sheet_path = f"{tmp_path}/sheet"
    data_dir = f"{tmp_path}/data"
    lines_df = read_transactions(spark, tiny_dir).drop("line_id", "received_at")
    renamed_df = lines_df.withColumnsRenamed(
        {"sold_at": "Sold.at", "device_name": "DeviceName"}
    )
    renamed_df.write.options(**CSV_OPTIONS).csv(sheet_path, header=True)
    main(["import-sheet", sheet_path, data_dir, "--headers", "Sold.at=sold_at"], spark)
    *_, plan_df = run_in_parallel(
        spark,
        [
            lambda: main(
                [
                    "forecast",
                    data_dir,
                    f"{tmp_path}/out",
                    "--models",
                    "RF",
                    "--forest-trees",
                    "5",
                ],
                spark,
            ),
            lambda: main(["recommend", data_dir, f"{tmp_path}/out"], spark),
            lambda: stocking.plan_from_sheet(
                spark,
                sheet_path,
                f"{tmp_path}/plan",
                {"Sold.at": "sold_at"},
                True,
                FAST_FORECAST_SETTINGS,
            ),
        ],
    )

    imported_rows = read_transactions(spark, data_dir).toArrow().to_pylist()
    complete_dir = write_tables(
        tmp_path / "complete", cabinet_transactions=imported_rows
    )
    reference = build_reference_on_prepared(complete_dir, tmp_path / "prepared")
    daily_pdf = query_to_pandas(complete_dir, SELECTED_DAYS_SQL)
    expected_additions = collect_for_cabinets(
        reference.recommendations, reference.served
    )
    expected_removals = [
        (cabinet, rank, worst_item)
        for cabinet, rank, *_, worst_item in collect_for_cabinets(
            reference.merged, {row[0] for row in expected_additions}
        )
    ]
    last_week_units = (
        daily_pdf[daily_pdf.day_no > daily_pdf.n_days - 7]
        .groupby(SERIES_KEYS)
        .units.sum()
    )

    def collect_plan_rows(action: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            plan_df.where(plan_df.plan_action == action), "device_name", *columns
        )

    assert (
        collect_plan_rows("add", "item_rank", "item") == expected_additions != []
        and collect_plan_rows("remove", "item_rank", "item") == expected_removals
    )
    assert (
        collect_plan_rows("stock", "item", "last_week_units")
        == [(*key, units) for key, units in last_week_units.items()]
        != []
    )
    assert (
        0.5
        < sum(units for _, units in collect_plan_rows("stock", "forecast_units"))
        / last_week_units.sum()
        < 2
    )
    published_dfs = [
        spark.read.csv(f"{tmp_path}/out/{name}", header=True)
        for name in ("recommendations", "backtest")
    ]
    assert [df.count() for df in published_dfs] == [
        len(expected_additions),
        (daily_pdf.split_name == "test").sum(),
    ]


def test_retraining_uses_merged_corrections(spark, tiny_dir, tmp_path):
    weekly_pdf = retraining.run(
        spark, tiny_dir, str(tmp_path), "first", FAST_FORECAST_SETTINGS
    ).toPandas()
    merged_rows, rules = (
        connect_duckdb(tiny_dir).sql(query).to_arrow_table().to_pylist()
        for query in (ingest_sql.MERGE_EXPORT_CORRECTIONS, "FROM device_name_rules")
    )
    merged_dir = write_tables(
        tmp_path / "merged", cabinet_transactions=merged_rows, device_name_rules=rules
    )
    daily_pdf = query_to_pandas(merged_dir, SELECTED_DAYS_SQL)
    lines_pdf = query_to_pandas(
        merged_dir,
        f"SELECT *, sold_at::DATE AS sale_day FROM ({ingest_sql.PREPARE_TRANSACTIONS})",
    )
    changed_pdf = lines_pdf[
        lines_pdf.line_id.isin(
            [row["line_id"] for row in merged_rows if row["change_kind"] != "kept"]
        )
    ]

    daily_pdf["week_end"] = (
        pd.to_datetime(daily_pdf.sale_day) + pd.offsets.Week(0, weekday=6)
    ).dt.date
    actuals_pdf = weekly_pdf[weekly_pdf.is_predicted == "FALSE"].set_index(
        [*SERIES_KEYS, "week_end"]
    )
    assert (
        actuals_pdf.units.to_dict()
        == daily_pdf.groupby([*SERIES_KEYS, "week_end"]).units.sum().to_dict()
    )
    changes_per_week = (
        changed_pdf.merge(daily_pdf, on=[*SERIES_KEYS, "sale_day"])
        .groupby([*SERIES_KEYS, "week_end"])
        .size()
    )
    assert (
        actuals_pdf.changed_lines[actuals_pdf.changed_lines > 0].to_dict()
        == changes_per_week.to_dict()
        != {}
    )
    assert weekly_pdf.forecast_units.count() == daily_pdf.groupby(SERIES_KEYS).ngroups

    cli_args = [
        "--stored-transactions",
        f"{tmp_path}/transactions",
        "--models",
        "RF",
        "--forest-trees",
        "5",
    ]
    main(["forecast", tiny_dir, f"{tmp_path}/again", *cli_args], spark)
    first_run_df, rerun_df = (
        spark.read.csv(f"{tmp_path}/{name}", header=True)
        for name in ("backtest", "again/backtest")
    )
    assert collect_sorted_rows(
        first_run_df, *SERIES_KEYS, "sale_day", "predictions"
    ) == collect_sorted_rows(rerun_df, *SERIES_KEYS, "sale_day", "predictions")


def test_weather_and_holiday_sheets_support_header_aliases(spark, tmp_path):
    (tmp_path / "w.csv").write_text(
        ",country,countryName,Temp\n2022-03-06 12:00:00Z,NL,Northland,4.5\n"
    )
    (tmp_path / "h.csv").write_text(",date,Country\n0,2022-12-25,NL\n")
    sheet_paths = {
        "weather_sheet": f"{tmp_path}/w.csv",
        "holiday_sheet": f"{tmp_path}/h.csv",
    }
    sources = SourceOverrides(**sheet_paths, headers=["Temp=temperature"]).beside(
        spark, str(tmp_path)
    )
    assert collect_sorted_rows(
        ingest.load_weather_daily(spark, sources), "country", "temperature", "humidity"
    ) == [("NL", 4.5, None)]
    assert collect_sorted_rows(ingest.load_holiday_days(spark, sources)) == [
        ("NL", "12-25")
    ]
    with pytest.raises(FileNotFoundError, match="no table cabinet_transactions"):
        read_transactions(spark, sources)


def test_lines_prepared_by_streaming_are_not_cleaned_again(spark, tmp_path):
    PreparedLines(spark, str(tmp_path), rules=None).apply(
        transactions(spark, [{}]), Load("till")
    )
    sources = SourceOverrides(stored_prepared_lines=f"{tmp_path}/lines").beside(
        spark, str(tmp_path)
    )
    assert collect_sorted_rows(
        load_prepared_transactions(spark, sources), "device_name"
    ) == [("Lobby-Northland",)]


def test_ingest_job_persists_quarantined_lines_with_source_file_name(
    spark, tiny_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set(scratch.OUTPUT_DIR_KEY, str(tmp_path))
    ingest.ingest_transaction_exports(session, tiny_dir)
    quarantined_df = read_stored_table(
        spark, f"{tmp_path}/ingested/quarantine", "file_name string, raw_line string"
    )
    assert (
        collect_sorted_rows(quarantined_df)
        == collect_sorted_rows(
            ingest.rejected_export_lines(spark, tiny_dir), "file_name", "raw_line"
        )
        != []
    )

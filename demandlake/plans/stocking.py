"""Weekly stocking plan: what each cabinet should stock, add and remove, based only on sales data."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.calendar import date_literal
from demandlake.plans import recommend
from demandlake.plans.forecast import ForecastJob, ForecastSettings
from demandlake.schemas import SERIES_KEYS, to_ddl
from demandlake.scratch import materialize, short_lived_scratch
from demandlake.session import run_in_parallel
from demandlake.sources.sales_sheet import read_sales_sheet
from demandlake.sources.sinks import publish_csv, read_published
from demandlake.sources.tables import TableSource, with_tables

PLAN_COLUMNS = {
    "device_name": "string",
    "plan_action": "string",
    "item": "string",
    "item_rank": "int",
    "last_week_units": "bigint",
    "forecast_units": "double",
}


def _compute_stocking_needs(job: ForecastJob) -> DataFrame:
    job.train()
    is_forecast = F.col("is_predicted") == "TRUE"
    history_end = job.history.end
    return (
        job.infer()
        .where(
            F.col("sale_day")
            > date_literal(history_end and history_end - timedelta(weeks=1))
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum(F.when(~is_forecast, F.col("actuals"))).alias("last_week_units"),
            F.sum(F.when(is_forecast, F.col("actuals"))).alias("forecast_units"),
        )
    )


def _to_plan_actions(df: DataFrame, action: str, **column_mapping: str) -> DataFrame:
    mapped = df.withColumns(
        {
            "plan_action": F.lit(action),
            **{name: F.col(source) for name, source in column_mapping.items()},
        }
    )
    missing_columns = {
        name: F.lit(None) for name in PLAN_COLUMNS if name not in mapped.columns
    }
    return mapped.withColumns(missing_columns).select(
        [F.col(name).cast(dtype) for name, dtype in PLAN_COLUMNS.items()]
    )


def plan_week(
    spark: SparkSession,
    data: TableSource,
    output_dir: str,
    forecast_settings: ForecastSettings = ForecastSettings(),
    recommend_settings: recommend.RecommendSettings = recommend.RecommendSettings(),
) -> DataFrame:
    """Run the forecasting and assortment jobs, and publish their outputs and the resulting ``plan`` table.

    Removals are recommended only for cabinets that also have recommended additions.
    """
    job = ForecastJob(spark, data, output_dir, forecast_settings)
    with short_lived_scratch(spark):
        stocking_needs, assortment_result = run_in_parallel(
            spark,
            [
                lambda: _compute_stocking_needs(job),
                lambda: recommend.run(spark, data, output_dir, recommend_settings),
            ],
        )
        removal_candidates = assortment_result.top_products.join(
            assortment_result.recommendations, "device_name", "semi"
        )
        plan = (
            _to_plan_actions(stocking_needs, "stock", item="barcode")
            .union(
                _to_plan_actions(
                    assortment_result.recommendations,
                    "add",
                    item="offer",
                    item_rank="rec_rank",
                )
            )
            .union(
                _to_plan_actions(
                    removal_candidates,
                    "remove",
                    item="product_to_remove",
                    item_rank="survivor_rank",
                )
            )
        )
        publish_csv(plan, output_dir, "plan")
    return read_published(spark, output_dir, "plan", to_ddl(PLAN_COLUMNS))


def plan_from_sheet(
    spark: SparkSession,
    sheet_path: str,
    output_dir: str,
    headers: Mapping[str, str] | None = None,
    multi_line: bool = False,
    forecast_settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Run ``plan_week`` on a CSV sales sheet alone (see ``read_sales_sheet``), materialized so it is parsed once."""
    with short_lived_scratch(spark):
        transactions = materialize(
            read_sales_sheet(spark, sheet_path, headers, multi_line)
        )
        return plan_week(
            spark,
            with_tables(cabinet_transactions=transactions),
            output_dir,
            forecast_settings,
        )

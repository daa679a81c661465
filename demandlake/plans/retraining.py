"""Periodic retraining job: merge a delivery into the stored transactions, then retrain and forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.calendar import week_end
from demandlake.operators.series import filter_dated_sales
from demandlake.plans.forecast import ForecastJob, ForecastSettings
from demandlake.plans.ingest import CorrectedTransactions
from demandlake.plans.inputs import load_prepared_transactions
from demandlake.schemas import SERIES_KEYS
from demandlake.scratch import short_lived_scratch
from demandlake.sources.sinks import publish_csv, read_published
from demandlake.sources.tables import (
    TableSource,
    read_table,
    read_transactions,
    with_tables,
)


def _aggregate_by_week(forecast: DataFrame, changed_lines: DataFrame) -> DataFrame:
    changes = filter_dated_sales(changed_lines).withColumn(
        "sale_day", F.to_date("sold_at")
    )
    week = week_end("sale_day").alias("week_end")
    is_actual = F.col("is_predicted") == "FALSE"
    weekly_totals = forecast.groupBy(
        *SERIES_KEYS, week, "is_predicted", "model_name"
    ).agg(F.sum("actuals").alias("total"))
    return weekly_totals.join(
        changes.groupBy(*SERIES_KEYS, week).count(), [*SERIES_KEYS, "week_end"], "left"
    ).select(
        *SERIES_KEYS,
        "week_end",
        "is_predicted",
        F.when(is_actual, F.col("total").cast("bigint")).alias("units"),
        F.when(is_actual, F.coalesce("count", F.lit(0))).alias("changed_lines"),
        F.when(~is_actual, F.col("total")).alias("forecast_units"),
        "model_name",
    )


def derive_delivery_name(exports: DataFrame) -> str:
    """Derive a deterministic delivery name from the row count and an order-independent content hash."""
    digest = F.hex(F.bit_xor(F.xxhash64(*exports.columns)))
    return exports.agg(
        F.concat_ws("-", F.lit("exports"), F.count("*"), digest)
    ).first()[0]


def run(
    spark: SparkSession,
    data: TableSource,
    output_dir: str,
    delivery_name: str,
    settings: ForecastSettings = ForecastSettings(),
    period: str = "month",
) -> DataFrame:
    """Merge a delivery, retrain, and publish ``weekly_forecast``.

    The table holds each series' corrected weekly actuals, the number of lines changed by deliveries, and the next
    week's forecast. The merged transactions, the quarantine and both forecasting job outputs are also written to
    ``output_dir``. The first run initializes the stored table from the input transactions. Reprocessing a delivery
    is idempotent.
    """
    with short_lived_scratch(spark):
        corrected = CorrectedTransactions(spark, output_dir, period)
        exports = read_table(spark, data, "transaction_exports")
        merged = corrected.start_and_merge(
            read_transactions(spark, data), exports, delivery_name
        ).table

        job = ForecastJob(
            spark, with_tables(data, cabinet_transactions=merged), output_dir, settings
        )
        job.train()
        changed_source = with_tables(
            data, cabinet_transactions=merged.where("change_kind != 'kept'")
        )
        changed_lines = load_prepared_transactions(
            spark, changed_source, settings.start_date, settings.organizations
        )
        weekly_forecast = _aggregate_by_week(job.infer(), changed_lines)
        publish_csv(weekly_forecast, output_dir, "weekly_forecast")
    return read_published(spark, output_dir, "weekly_forecast", weekly_forecast.schema)

"""Track incoming sales against previously issued forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.calendar import week_end
from demandlake.operators.scoring import get_latest_forecasts
from demandlake.operators.series import aggregate_daily_sales
from demandlake.schemas import SERIES_KEYS
from demandlake.scratch import materialize
from demandlake.sources.stored_table import Load, StoredTable, partition_by_period
from demandlake.streaming.live_table import LiveTable, make_additive_merge

SERIES_DAY_KEYS = [*SERIES_KEYS, "sale_day"]
CABINET_WEEK_KEYS = ["device_name", "week_end"]

_merge_sales = make_additive_merge("units", "n_lines")


def _merge_latest_weeks(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep the latest version of each week. Sales lines are append-only, so it has the highest ``n_lines``."""
    version = F.struct("n_lines", "predicted_units", "actual_units", "absolute_error")
    grouped = stored.unionByName(changes).groupBy("model_name", *CABINET_WEEK_KEYS)
    return grouped.agg(F.max(version).alias("latest")).select(
        "model_name", *CABINET_WEEK_KEYS, "latest.*"
    )


class ForecastMonitor(LiveTable):
    """Live table of predicted units, actual units and summed daily absolute error per model, cabinet and week.

    Absolute error is not additive across batches, so actual units for each forecast day are stored in a
    second table and used to recompute the cabinet weeks affected by a load. A load writes only its own
    sales and a new version of those weeks, even for late-arriving data.
    """

    columns = (*SERIES_KEYS, "sold_at", "total_count")

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        forecast_log: DataFrame,
        period: str = "month",
    ):
        super().__init__(spark, base_path)
        sales_schema = "device_name string, barcode string, sale_day date, week_end date, units bigint, n_lines bigint"
        weeks_schema = (
            "model_name string, device_name string, week_end date, n_lines bigint, "
            "predicted_units double, actual_units bigint, absolute_error double"
        )
        partitioning = partition_by_period(F.col("week_end"), period)
        self._sales = StoredTable(
            spark, f"{base_path}/sales", sales_schema, partitioning
        )
        self._weeks = StoredTable(
            spark, f"{base_path}/weeks", weeks_schema, partitioning
        )
        self._forecasts = materialize(
            get_latest_forecasts(forecast_log).withColumn(
                "week_end", week_end("sale_day")
            )
        )
        self._weeks.append(
            Load("forecasts"), self._summarize(self._forecasts, self._sales.read([]))
        )

    def apply(self, transactions: DataFrame, load_id: Load) -> None:
        if self._weeks.has(load_id):
            return
        new_sales = aggregate_daily_sales(
            transactions, F.count("*").alias("n_lines")
        ).join(self._forecasts, SERIES_DAY_KEYS, "semi")
        new_sales = materialize(new_sales.withColumn("week_end", week_end("sale_day")))
        self._sales.append(load_id, new_sales, _merge_sales)
        sales = self._sales.read(self._sales.parts_of(new_sales)).join(
            new_sales, CABINET_WEEK_KEYS, "semi"
        )
        forecasts = self._forecasts.join(new_sales, CABINET_WEEK_KEYS, "semi")
        self._weeks.append(
            load_id,
            self._summarize(forecasts, _merge_sales(sales, sales.limit(0))),
            _merge_latest_weeks,
        )

    @staticmethod
    def _summarize(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
        daily_df = forecasts.join(
            sales.drop("week_end"), SERIES_DAY_KEYS, "left"
        ).fillna(0, ["units", "n_lines"])
        return daily_df.groupBy("model_name", *CABINET_WEEK_KEYS).agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("predictions").alias("predicted_units"),
            F.sum("units").alias("actual_units"),
            F.expr("sum(abs(units - predictions))").alias("absolute_error"),
        )

    def read(self) -> DataFrame:
        versions = self._weeks.read()
        return _merge_latest_weeks(versions, versions.limit(0)).drop("n_lines")

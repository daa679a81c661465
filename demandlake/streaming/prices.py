"""Running demand and revenue share per price."""

from pyspark.sql import DataFrame, SparkSession

from demandlake.operators.pricing import (
    ARM_KEYS,
    aggregate_demand_by_price,
    revenue_share,
    with_several_prices,
)
from demandlake.sources.stored_table import Load, partition_by_hash
from demandlake.streaming.live_table import LiveTable, RunningTotals


class PriceShares(LiveTable):
    """Live table of demand and revenue share per price.

    Single-price products are stored in case a second price arrives, but are filtered out on read.
    """

    columns = (*ARM_KEYS, "total_count")

    def __init__(self, spark: SparkSession, base_path: str, n_partitions: int = 8):
        super().__init__(spark, base_path)
        key_schema = "device_name string, product_name string, price double"
        self._arms = RunningTotals(
            spark,
            f"{base_path}/arms",
            key_schema,
            ["demand"],
            partition_by_hash("device_name", n_partitions),
        )

    def apply(self, transactions: DataFrame, load_id: Load) -> None:
        self._arms.add(
            load_id, aggregate_demand_by_price(transactions.where("price IS NOT NULL"))
        )

    def read(self) -> DataFrame:
        return (
            with_several_prices(self._arms.read())
            .drop("n_prices")
            .withColumn("revenue_share", revenue_share())
        )

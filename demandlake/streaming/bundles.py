"""Running counts of purchased bundles, where an order's lines may arrive in different batches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlake.operators.offers import MAX_BUNDLE_SIZE, offer_name
from demandlake.operators.purchases import filter_named_products, filter_valid_purchases
from demandlake.scratch import materialize
from demandlake.sources.stored_table import (
    Load,
    StoredTable,
    partition_by_hash,
    single_partition,
)
from demandlake.streaming.live_table import LiveTable, RunningTotals


def _bundle_count_struct(products_col: str, delta: int) -> Column:
    offer = F.when(
        F.size(products_col).between(2, MAX_BUNDLE_SIZE), offer_name(products_col)
    )
    return F.struct(offer.alias("offer"), F.lit(delta).alias("n_orders"))


class BundleCounts(LiveTable):
    """Order counts per bundle. A late line decrements its order's previous bundle and increments the new one.

    A second table logs the products that each load added to an order. An order that exceeds ``MAX_BUNDLE_SIZE``
    can never be a bundle again, so no further products are logged for it.
    """

    columns = (
        "order_id",
        "name_clean",
        "order_status",
        "customer_id",
        "category",
        "cabinet_ranking",
    )

    def __init__(self, spark: SparkSession, folder: str, n_parts: int = 8):
        super().__init__(spark, folder)
        self._counts = RunningTotals(
            spark,
            f"{folder}/counts",
            "offer string",
            ["n_orders"],
            partition_by_hash("offer", n_parts),
        )
        self._orders = StoredTable(
            spark,
            f"{folder}/orders",
            "order_id bigint, added array<string>",
            single_partition(),
        )

    def apply(self, transactions: DataFrame, load_id: Load) -> None:
        if self._orders.has(load_id):
            return
        updated_df = materialize(self._grown_orders(transactions))
        deltas_df = updated_df.select(
            F.inline(
                F.array(
                    _bundle_count_struct("before", -1), _bundle_count_struct("after", 1)
                )
            )
        )
        net_deltas_df = (
            deltas_df.where("offer IS NOT NULL")
            .groupBy("offer")
            .agg(F.sum("n_orders").alias("n_orders"))
        )
        # Commit the counts first: if the job fails between the two commits, the retry still sees the old orders.
        self._counts.add(load_id, net_deltas_df)
        self._orders.append(
            load_id,
            updated_df.select(
                "order_id", F.array_except("after", "before").alias("added")
            ),
        )

    def _grown_orders(self, transactions: DataFrame) -> DataFrame:
        """Return the ``before`` and ``after`` product arrays of orders that gain a product in this load."""
        order_window = Window.partitionBy("order_id").orderBy("name_clean")
        incoming_df = materialize(
            filter_named_products(filter_valid_purchases(transactions))
            .where("order_id IS NOT NULL")
            .select("order_id", "name_clean")
            .distinct()
            .withColumn("place", F.row_number().over(order_window))
            .where(F.col("place") <= MAX_BUNDLE_SIZE + 1)
            .groupBy("order_id")
            .agg(F.collect_list("name_clean").alias("arrived"))
        )
        # Order IDs increase over time, so pushing this range filter down to Parquet skips most of the log.
        min_order_id, max_order_id = incoming_df.agg(
            F.min("order_id"), F.max("order_id")
        ).first()
        existing_df = (
            self._orders.read()
            .where(F.col("order_id").between(F.lit(min_order_id), F.lit(max_order_id)))
            .join(incoming_df, "order_id", "semi")
            .groupBy("order_id")
            .agg(F.flatten(F.collect_list("added")).alias("before"))
        )
        return (
            incoming_df.join(existing_df, "order_id", "left")
            .withColumn("before", F.coalesce("before", F.array()))
            .select(
                "order_id", "before", F.array_union("before", "arrived").alias("after")
            )
            .where(
                (F.size("before") <= MAX_BUNDLE_SIZE)
                & (F.size("after") > F.size("before"))
            )
        )

    def read(self) -> DataFrame:
        return self._counts.read().where("n_orders > 0")

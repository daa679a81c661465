"""The order lines used to train the recommender.

Recommender steps process several cabinet clusters at once, keyed by ``cluster_id``. An unclustered fleet
is treated as a single cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLUSTER_COLUMN = "cluster_id"
PRODUCT_KEYS = [CLUSTER_COLUMN, "name_clean"]

# Sentinel values for a completed order, an anonymous customer, an uncategorized product and a test cabinet.
COMPLETED_STATUS = "DONE"
ANONYMOUS_CUSTOMER_ID = "non_customer_id"
UNCATEGORIZED = "uncategorized"
TEST_CABINET_RANKING = 1000000.0


def filter_valid_purchases(transactions: DataFrame) -> DataFrame:
    """Keep completed purchases of categorized products by known customers, excluding test cabinets."""
    valid_purchases = transactions.where(
        (F.col("order_status") == COMPLETED_STATUS)
        & (F.col("customer_id") != ANONYMOUS_CUSTOMER_ID)
        & ~F.col("category").eqNullSafe(UNCATEGORIZED)
        & ~F.col("cabinet_ranking").eqNullSafe(TEST_CABINET_RANKING)
    )
    return valid_purchases.withColumn("engagement", F.expr("if(name_clean = '', 0, 1)"))


def filter_named_products(lines: DataFrame) -> DataFrame:
    """Keep order lines with a non-empty product name, since only named products can be recommended."""
    return lines.where(F.col("name_clean") != "")


def get_customer_home_sites(lines: DataFrame) -> DataFrame:
    """Return each customer's most frequent site by order lines as ``home``, which sorts by country and operator."""
    site_keys = ["new_location", "organization_id", "location_name"]
    site_counts = lines.groupBy("customer_id", *site_keys).count()
    most_frequent = F.max(F.struct("count", F.concat_ws("/", *site_keys).alias("site")))
    return site_counts.groupBy("customer_id").agg(most_frequent["site"].alias("home"))


def assign_single_cluster(lines: DataFrame) -> DataFrame:
    return lines.withColumn(CLUSTER_COLUMN, F.lit(0))

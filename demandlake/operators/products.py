"""Product features: price and frequency labels, attribute profiles, and approximate statistics for large catalogues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.functions.exact import cents
from demandlake.functions.nulls import all_not_null
from demandlake.operators.joins import join_lookup
from demandlake.operators.purchases import CLUSTER_COLUMN, PRODUCT_KEYS
from demandlake.operators.ranking import number_rows

ATTRIBUTE_COLUMNS = [
    "category",
    "new_location",
    "location_name",
    "segment_1",
    "product_type_clean",
]
LABEL_COLUMNS = ["price_label", "frequency_label"]

# HyperLogLog sketches with 2^14 registers: under 1% standard error, and exact at low cardinality.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 10000


def _compute_product_metrics(lines: DataFrame) -> DataFrame:
    """Compute ``mean_price`` and ``n_orders`` per product, plus a decimal ``mean_cents`` that preserves ties.

    Prices are aggregated separately, since the distinct order count would shuffle a partial sum for every order.
    """
    mean_cents = F.try_divide(
        F.sum(cents("price_euro")).cast("decimal(38,18)"), F.count("price_euro")
    )
    prices = lines.groupBy(*PRODUCT_KEYS).agg(
        F.avg("price_euro").alias("mean_price"), mean_cents.alias("mean_cents")
    )
    order_counts = lines.groupBy(*PRODUCT_KEYS).agg(
        F.count_distinct("order_id").alias("n_orders")
    )
    by_product = prices.unionByName(order_counts, allowMissingColumns=True).groupBy(
        *PRODUCT_KEYS
    )
    return by_product.agg(
        *[F.max(name).alias(name) for name in ("mean_price", "n_orders", "mean_cents")]
    )


def _compute_tercile_edges(ranked: DataFrame, measures: list[str]) -> DataFrame:
    """Compute the tercile edges ``<measure>_1`` and ``<measure>_2`` per cluster from each measure's ranked values.

    An interpolated quantile lies between two adjacent values, so using the lower one splits the products
    identically and avoids rounding error.
    """

    def get_edge(measure: str, tercile: int) -> Column:
        is_edge = F.expr(
            f"measure = '{measure}' AND position = (n_rows - 1) * {tercile} div 3"
        )
        return F.max(F.when(is_edge, F.col("value"))).alias(f"{measure}_{tercile}")

    return ranked.groupBy(CLUSTER_COLUMN).agg(
        *[get_edge(measure, tercile) for measure in measures for tercile in (1, 2)]
    )


def assign_tercile_labels(lines: DataFrame) -> DataFrame:
    """Label products low, medium or high by mean price and by order count. Equal values get equal labels."""
    measures = ["mean_cents", "n_orders"]
    metrics = _compute_product_metrics(lines).withColumn(
        "measured", F.struct("mean_price", *measures)
    )
    unpivoted = metrics.unpivot(
        [*PRODUCT_KEYS, "measured"], measures, "measure", "value"
    ).where(all_not_null("value"))
    ranked = number_rows(
        unpivoted, ["value", "name_clean"], within=[CLUSTER_COLUMN, "measure"]
    )
    products = ranked.where("measure = 'n_orders'").select(*PRODUCT_KEYS, "measured.*")
    cluster_edges = F.broadcast(_compute_tercile_edges(ranked, measures))

    def assign_label(measure: str) -> Column:
        value = F.col(measure)
        is_low = value <= F.col(f"{measure}_1")
        is_at_most_medium = value <= F.col(f"{measure}_2")
        return (
            F.when(is_low, "low")
            .when(is_at_most_medium, "medium")
            .when(value.isNotNull(), "high")
        )

    return products.join(cluster_edges, CLUSTER_COLUMN).select(
        *PRODUCT_KEYS,
        "mean_price",
        "n_orders",
        assign_label("mean_cents").alias("price_label"),
        assign_label("n_orders").alias("frequency_label"),
    )


def build_content_profiles(lines: DataFrame) -> DataFrame:
    """Build one row per product and observed attribute combination without nulls, with the product's labels."""
    by_attributes = lines.where(all_not_null(*ATTRIBUTE_COLUMNS)).groupBy(
        *PRODUCT_KEYS, *ATTRIBUTE_COLUMNS
    )
    profiles = by_attributes.agg(F.avg("price_euro").alias("mean_price"))
    return join_lookup(
        profiles,
        assign_tercile_labels(lines).select(*PRODUCT_KEYS, *LABEL_COLUMNS),
        PRODUCT_KEYS,
        costly=True,
    )


def estimate_reach(lines: DataFrame) -> DataFrame:
    """Count order lines and estimate distinct customers and orders per product, in a single pass."""

    def estimate_distinct_count(column: str) -> Column:
        sketch = F.hll_sketch_agg(column, SKETCH_BITS)
        # Union the sketch with itself: only a merged sketch estimates from its registers alone,
        # which makes the result independent of row order and duplicates.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    return lines.groupBy("name_clean").agg(
        F.count("*").alias("n_lines"),
        estimate_distinct_count("customer_id").alias("n_customers"),
        estimate_distinct_count("order_id").alias("n_orders"),
    )


def estimate_tercile_edges(lines: DataFrame) -> DataFrame:
    """Approximate the tercile edges of mean price and order count, accepting a small rank error to avoid a sort."""
    return (
        _compute_product_metrics(lines)
        .unpivot(CLUSTER_COLUMN, ["mean_price", "n_orders"], "measure", "value")
        .where(all_not_null("value"))
        .groupBy(CLUSTER_COLUMN, "measure")
        .agg(
            F.count("*").alias("n_products"),
            F.percentile_approx("value", [1 / 3, 2 / 3], QUANTILE_ACCURACY).alias(
                "edges"
            ),
        )
        .select(
            CLUSTER_COLUMN,
            "measure",
            "n_products",
            F.posexplode("edges").alias("place", "edge"),
        )
        .select(
            CLUSTER_COLUMN,
            "measure",
            (F.col("place") + 1).alias("edge_no"),
            "n_products",
            "edge",
        )
    )

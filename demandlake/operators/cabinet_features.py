"""Build cabinet clustering features from each cabinet's best-selling products."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.functions.calendar import elapsed_days
from demandlake.functions.exact import (
    cents_to_euros,
    floor_share,
    total_cents,
    total_units,
)
from demandlake.functions.nulls import all_not_null
from demandlake.operators.encoding import (
    build_min_max_exprs,
    one_hot,
    add_label_codes,
    add_one_hot_vectors,
)
from demandlake.schemas import SERIES_KEYS
from demandlake.scratch import materialize

BEST_SELLER_SHARE = 0.30

FEATURE_KEYS = [
    "device_name",
    "name_clean",
    "category",
    "new_location",
    "location_name",
    "segment_1",
]
SCALED_COLUMNS = {
    "mean_price": "price_scaled",
    "units": "units_scaled",
    "revenue": "revenue_scaled",
    "cab_age": "age_scaled",
}
INDEXED_COLUMNS = {
    "device_name": "device_code",
    "name_clean": "name_code",
    "location_name": "location_code",
}
ONE_HOT_COLUMNS = ["category", "new_location", "segment_1"]


def _filter_best_sellers(
    totals: DataFrame, barcode_cents: Column, share: float
) -> DataFrame:
    """Filter to each cabinet's top barcodes by revenue. ``totals`` may contain multiple rows per barcode."""
    cabinet_window = Window.partitionBy("device_name")
    return (
        totals.withColumn("barcode_cents", barcode_cents)
        .withColumn(
            "revenue_rank",
            F.dense_rank().over(
                cabinet_window.orderBy(F.desc("barcode_cents"), "barcode")
            ),
        )
        .withColumn("n_barcodes", F.max("revenue_rank").over(cabinet_window))
        .where(F.col("revenue_rank") <= floor_share(F.col("n_barcodes"), share))
    )


def get_best_sellers(
    order_lines: DataFrame, share: float = BEST_SELLER_SHARE
) -> DataFrame:
    """Return the top ``share`` of each cabinet's barcodes by revenue, breaking ties by barcode."""
    totals = (
        order_lines.where(all_not_null(*SERIES_KEYS))
        .groupBy(*SERIES_KEYS)
        .agg(total_cents().alias("cents"))
    )
    best_sellers = _filter_best_sellers(totals, F.col("cents"), share)
    return best_sellers.select(
        *SERIES_KEYS, cents_to_euros("cents").alias("revenue"), "revenue_rank"
    )


def build_cluster_features(
    order_lines: DataFrame, share: float = BEST_SELLER_SHARE
) -> DataFrame:
    """Compute mean price, units and revenue of each cabinet's best sellers, plus cabinet age, in a single scan."""
    totals = (
        order_lines.where(all_not_null(*SERIES_KEYS))
        .groupBy("barcode", *FEATURE_KEYS)
        .agg(
            total_cents().alias("cents"),
            total_units().alias("units"),
            F.sum("price_euro").alias("price_sum"),
            F.count("price_euro").alias("n_prices"),
            F.min("sold_at").alias("first_at"),
            F.max("sold_at").alias("last_at"),
        )
        .repartition("device_name")
    )
    window = Window.partitionBy("device_name")
    return (
        _filter_best_sellers(
            totals, F.sum("cents").over(Window.partitionBy(*SERIES_KEYS)), share
        )
        .withColumn(
            "cab_age",
            elapsed_days(F.min("first_at").over(window), F.max("last_at").over(window)),
        )
        .where(all_not_null(*FEATURE_KEYS))
        .groupBy(*FEATURE_KEYS)
        .agg(
            F.try_divide(F.sum("price_sum"), F.sum("n_prices")).alias("mean_price"),
            F.sum("units").alias("units"),
            (F.sum("cents") / 100).alias("revenue"),
            F.max("cab_age").alias("cab_age"),
        )
    )


def _scale_and_index(features: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    features = materialize(features)
    scaled = build_min_max_exprs(features, list(SCALED_COLUMNS))
    scaled["mean_price"] = F.round(scaled["mean_price"], 9)
    indexed, n_values = add_label_codes(features, [*INDEXED_COLUMNS, *ONE_HOT_COLUMNS])
    return (
        indexed.withColumns(
            {name: scaled[source] for source, name in SCALED_COLUMNS.items()}
        ),
        n_values,
    )


def encode_cluster_features(features: DataFrame) -> DataFrame:
    """Min-max scale numeric features, label-encode names, and one-hot encode category, country and segment."""
    indexed, n_values = _scale_and_index(features)
    return indexed.select(
        *FEATURE_KEYS,
        *SCALED_COLUMNS.values(),
        *[
            F.col(f"{source}_code").alias(name)
            for source, name in INDEXED_COLUMNS.items()
        ],
        F.concat(
            *[one_hot(f"{name}_code", n_values[name]) for name in ONE_HOT_COLUMNS]
        ).alias("one_hot"),
    )


def assemble_cluster_vectors(features: DataFrame) -> DataFrame:
    """Assemble the ``encode_cluster_features`` values into a ``features`` vector, sparse when that is smaller.

    Label codes are also scaled to [0, 1]; otherwise they would dominate every distance.
    """
    indexed, n_values = _scale_and_index(features)
    codes = {
        name: F.col(f"{source}_code") / max(n_values[source] - 1, 1)
        for source, name in INDEXED_COLUMNS.items()
    }
    encoded = add_one_hot_vectors(
        indexed.withColumns(codes), {name: n_values[name] for name in ONE_HOT_COLUMNS}
    )
    inputs = [
        *SCALED_COLUMNS.values(),
        *codes,
        *(f"{name}_flags" for name in ONE_HOT_COLUMNS),
    ]
    return (
        VectorAssembler(inputCols=inputs, outputCol="features")
        .transform(encoded)
        .select(*FEATURE_KEYS, "features")
    )

"""Skew handling: separate customers with short product lists from the few who have bought much of the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.operators.joins import join_lookup
from demandlake.scratch import materialize


def split_by_customer_size(
    df: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split a materialized DataFrame into customers with at most ``max_rows`` rows and the rest (None if empty)."""
    skewed_keys_df = materialize(
        df.groupBy("customer_id")
        .count()
        .where(F.col("count") > max_rows)
        .select("customer_id")
    )
    if skewed_keys_df.isEmpty():
        return df, None
    non_skewed_df = join_lookup(df, skewed_keys_df, ["customer_id"], "anti")
    return non_skewed_df, materialize(
        join_lookup(df, skewed_keys_df, ["customer_id"], "semi")
    )

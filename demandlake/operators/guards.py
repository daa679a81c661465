"""Data quality checks that fail a job before it writes bad data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """Raised when data violates a constraint that a job depends on."""


def find_duplicates(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Return the duplicated values of ``keys`` (all columns by default), with their row count in ``copies``."""
    return (
        df.groupBy(*(keys or df.columns))
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )


def require_unique(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Return ``df`` unchanged, or raise if it has duplicates on ``keys`` (all columns by default)."""
    duplicate = find_duplicates(df, keys).first()
    if duplicate is not None:
        raise DataQualityError(f"duplicate rows, for example {duplicate.asDict()}")
    return df


def require_same_total(
    before_df: DataFrame, after_df: DataFrame, column: str
) -> DataFrame:
    """Return ``after_df`` unchanged, or raise if the sum of the integer ``column`` differs from ``before_df``."""
    difference = (
        after_df.select(column)
        .union(before_df.select(-F.col(column)))
        .agg(F.sum(column))
        .first()[0]
    )
    if difference:
        raise DataQualityError(f"the total of {column} changed by {difference}")
    return after_df

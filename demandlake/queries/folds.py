"""Cross-validation folds over transaction lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.operators.folds import REPEATED, REPEATED_STRATIFIED, assign_folds
from demandlake.sources.tables import read_transactions


def repeated_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction line to one of three folds, in each of three independent repeats."""
    return assign_folds(
        read_transactions(spark, data_dir).select("line_id").distinct(),
        ["line_id"],
        REPEATED,
    )


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign timestamped transaction lines to repeated k-fold splits, stratified by sale hour."""
    timestamped = read_transactions(spark, data_dir).where("sold_at IS NOT NULL")
    lines = timestamped.select(
        "line_id", F.hour("sold_at").alias("sale_hour")
    ).distinct()
    folds = assign_folds(lines, ["line_id"], REPEATED_STRATIFIED, label="sale_hour")
    return folds.select("line_id", "repeat_no", "sale_hour", "fold")

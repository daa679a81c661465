"""Sliding windows over gap-filled daily series, as training examples for sequence models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.operators.series import TRAIN_SHARE, is_train, split_name
from demandlake.schemas import SERIES_KEYS


def _by_day():
    return Window.partitionBy(*SERIES_KEYS).orderBy("step_no")


def _min_max_scale(column: str, fit_condition: Column) -> Column:
    """Min-max scale each series, fitting on rows matching ``fit_condition``. If max equals min, only subtract min."""
    series_window = _by_day().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fit_values = F.when(fit_condition, F.col(column))
    min_value = F.min(fit_values).over(series_window)
    max_value = F.max(fit_values).over(series_window)
    return (F.col(column) - min_value) / F.when(max_value == min_value, 1).otherwise(
        max_value - min_value
    )


def _build_window_examples(
    daily_demand: DataFrame,
    input_column: str,
    label_column: str,
    length: int,
    train_share: float,
) -> DataFrame:
    history = F.array(
        [F.lag(input_column, lag).over(_by_day()) for lag in range(length, 0, -1)]
    )
    return (
        daily_demand.withColumns(
            {
                "history": history,
                "label": F.col(label_column),
                "split_name": split_name(train_share),
            }
        )
        .where((F.col("step_no") > length) & F.col("label").isNotNull())
        .select(*SERIES_KEYS, "sale_day", "split_name", "history", "label")
    )


def univariate_windows(
    daily_demand: DataFrame, length: int = 7, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Return each day's units as ``label`` and the previous ``length`` days' units as ``history``, oldest first.

    Both are min-max scaled using the series' training labels. Series without training labels are dropped.
    """
    scaled = daily_demand.withColumn(
        "scaled",
        _min_max_scale("units", is_train(train_share) & (F.col("step_no") > length)),
    )
    return _build_window_examples(scaled, "scaled", "scaled", length, train_share)


def multivariate_windows(
    daily_demand: DataFrame,
    features: Sequence[str],
    length: int = 14,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Like ``univariate_windows``, but each time step holds the day's ``features`` followed by its units.

    Each column is min-max scaled independently using the series' training days.
    """
    columns = [*features, "units"]
    scaled = daily_demand.withColumns(
        {name: _min_max_scale(name, is_train(train_share)) for name in columns}
    )
    return _build_window_examples(
        scaled.withColumn("vector", F.array(columns)),
        "vector",
        "units",
        length,
        train_share,
    )

"""Forecast error metrics, as aggregates over the columns ``actuals`` and ``predictions``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_METRICS = ("mae", "mse", "rmse", "mape")

# The substitute for zero in percentage errors, and the maximum acceptable relative squared error.
ZERO_REPLACEMENT = 0.1
TOLERANCE = 1.1

# Inclusive upper MAPE threshold for each confidence label.
HIGH_CONFIDENCE_MAPE = 0.30
MEDIUM_CONFIDENCE_MAPE = 0.70


def mean_squared_error() -> Column:
    return F.expr("avg((actuals - predictions) * (actuals - predictions))")


def _replace_zero(column: str) -> Column:
    return F.when(F.col(column) == 0, ZERO_REPLACEMENT).otherwise(F.col(column))


def error_metrics() -> list[Column]:
    """Return the MAE, MSE, RMSE and MAPE aggregates."""
    actual = _replace_zero("actuals")
    predicted = _replace_zero("predictions")
    return [
        F.expr("avg(abs(actuals - predictions))").alias("mae"),
        mean_squared_error().alias("mse"),
        F.sqrt(mean_squared_error()).alias("rmse"),
        F.avg(F.abs(actual - predicted) / F.abs(actual)).alias("mape"),
    ]


def tolerance_rate(tolerance: float = TOLERANCE) -> Column:
    """Return the fraction of rows whose squared error divided by the actual (by 1 if 0) is within ``tolerance``."""
    relative_error = F.expr(
        "(actuals - predictions) * (actuals - predictions) / if(actuals = 0, 1, actuals)"
    )
    return F.avg((relative_error <= tolerance).cast("double"))


def round_metric(metric: str) -> Column:
    """Round a metric to remove floating-point noise that depends on summation order."""
    return F.round(metric, 9)


def confidence_label(mape: str) -> Column:
    return (
        F.when(round_metric(mape) <= HIGH_CONFIDENCE_MAPE, "high_confidence")
        .when(round_metric(mape) <= MEDIUM_CONFIDENCE_MAPE, "medium_confidence")
        .otherwise("low_confidence")
    )

"""Prediction intervals for demand forecasts, calibrated from validation errors.

Relative error is much larger for low-volume products than for high-volume ones, so forecasts are binned into bands by
magnitude. Each band has its own empirical quantiles of the actual-to-forecast ratio. No distribution is assumed.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BANDS = 32
MIN_BAND_DAYS = 400


def _size() -> Column:
    """Return the scaled log forecast. Like the ratios, it is rounded to keep exact-percentile histograms small."""
    return F.rint(F.ln("predictions") * 100)


def _band_index(edges: list[float]) -> Column:
    return sum(((_size() > edge).cast("int") for edge in edges), F.lit(0))


@dataclass(frozen=True)
class Calibration:
    """Upper band edges, and the lower and upper forecast multipliers for each band."""

    edges: list[float]
    multiples: list[list[float]]

    def bounds(self) -> list[Column]:
        """Return the ``lower_units`` and ``upper_units`` columns, computed from ``predictions``."""
        multipliers = F.array([F.lit(pair) for pair in self.multiples])[
            F.coalesce(_band_index(self.edges), F.lit(0))
        ]
        lower, upper = (multipliers[i] * F.col("predictions") for i in range(2))
        return [lower.alias("lower_units"), upper.alias("upper_units")]


def calibrate(
    validation_df: DataFrame, lower_quantile: float, upper_quantile: float
) -> Calibration:
    """Calibrate prediction intervals from the materialized ``units`` and ``predictions`` of held-out days.

    If there are no positive predictions, both bounds equal the forecast.
    """
    forecasts_df = validation_df.where("predictions > 0")
    n_bands = min(MAX_BANDS, math.ceil(forecasts_df.count() / MIN_BAND_DAYS))
    if not n_bands:
        return Calibration([], [[1.0, 1.0]])
    size_quantiles = forecasts_df.agg(
        F.percentile(_size(), [band / n_bands for band in range(1, n_bands + 1)])
    ).first()[0]
    ratio = F.greatest(
        F.rint(F.col("units") / F.col("predictions") * 100) / 100, F.lit(0.0)
    )
    bands_df = forecasts_df.groupBy(_band_index(size_quantiles).alias("band")).agg(
        F.max(_size()), F.percentile(ratio, [lower_quantile, upper_quantile])
    )
    _, edges, multipliers = zip(*sorted(bands_df.collect()))
    return Calibration(list(edges[:-1]), list(multipliers))

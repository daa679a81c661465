"""Model inputs available at a forecast origin: the lookback window ending there and the target day's features.

Each row stores its lags once in ``past``, most recent first. The window for any horizon is a slice of that array, so
the origin-by-horizon table needs no join, and observations after the origin never leak into a model's inputs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.models.profiles import (
    to_double_array,
    centred_feature_exprs,
    descriptor_exprs,
)
from demandlake.schemas import SERIES_KEYS


@dataclass(frozen=True)
class WindowLayout:
    """Input layout for lookback windows of ``window_days`` and horizons up to ``days_ahead``.

    Each day in a window contributes the relative deviation of its units from baseline, followed by its ``features``.
    The target day contributes its features and series traits, all known in advance. Days before the start of a series
    are zero-padded.
    """

    features: Sequence[str]
    window_days: int
    days_ahead: int = 1

    def __post_init__(self):
        if "week_day" not in self.features:
            raise ValueError("a window model needs daily series")
        if min(self.window_days, self.days_ahead) < 1:
            raise ValueError("the window and the days ahead must be at least 1")

    @property
    def _own(self) -> list[str]:
        holiday_interaction = (
            ["is_holiday * quiet_weekends"] if "is_holiday" in self.features else []
        )
        return [
            *centred_feature_exprs(self.features),
            *descriptor_exprs(self.features),
            *holiday_interaction,
        ]

    @property
    def _step(self) -> list[str]:
        # Add 1 to the denominator so a single sale against a near-zero baseline doesn't produce a huge deviation.
        return [
            "nvl((units - usual) / (usual + 1), 0)",
            *centred_feature_exprs(self.features),
        ]

    @property
    def day_width(self) -> int:
        return 1 + len(self.features)

    @property
    def past_days(self) -> int:
        return self.window_days + self.days_ahead - 1

    @property
    def width(self) -> int:
        """The combined length of the ``past`` and ``own`` arrays."""
        return self.past_days * self.day_width + len(self._own)

    def with_past(
        self, profiled_df: DataFrame, condition: Column, **extra_columns: Column
    ) -> DataFrame:
        """Return the rows matching ``condition`` with their lags (``past``) and target-day features (``own``).

        ``extra_columns`` are computed before filtering, so they can use the full series.
        """
        window = Window.partitionBy(*SERIES_KEYS).orderBy("sale_day")
        zero_padding = F.array_repeat(F.lit(0.0), self.day_width)
        lags = [
            F.coalesce(F.lag("step", offset + 1).over(window), zero_padding)
            for offset in range(self.past_days)
        ]
        return (
            profiled_df.withColumns(extra_columns)
            .withColumn(
                "first_wanted",
                F.min(F.when(condition, F.col("sale_day"))).over(
                    Window.partitionBy(*SERIES_KEYS)
                ),
            )
            .where(F.datediff("first_wanted", "sale_day") <= self.past_days)
            .withColumn("step", to_double_array(self._step))
            .withColumn("past", F.concat(*lags))
            .where(condition)
            .withColumn("own", to_double_array(self._own))
        )

    def in_order(self, profiled_df: DataFrame) -> DataFrame:
        """Sort each partition by series and day, and add ``step`` and ``own`` without building ``past``.

        A row's lags are the ``step`` arrays of the preceding rows, of which ``n_before`` belong to its series.
        """
        n_before = (
            F.row_number().over(Window.partitionBy(*SERIES_KEYS).orderBy("sale_day"))
            - 1
        )
        sorted_df = profiled_df.withColumn("n_before", n_before).sortWithinPartitions(
            *SERIES_KEYS, "sale_day"
        )
        return sorted_df.withColumns(
            {"step": to_double_array(self._step), "own": to_double_array(self._own)}
        )

    def from_origin(self, df: DataFrame) -> DataFrame:
        """Replace ``past`` and ``own`` with the ``origin_day`` and ``inputs`` for each row's ``horizon``."""
        lookback = F.slice(
            "past",
            (F.col("horizon") - 1) * self.day_width + 1,
            self.window_days * self.day_width,
        )
        horizon_error = F.raise_error(
            F.lit(f"this model forecasts at most {self.days_ahead} days ahead")
        )
        inputs = F.when(
            F.col("horizon") <= self.days_ahead, F.concat(lookback, "own")
        ).otherwise(horizon_error)
        return df.withColumns(
            {"origin_day": F.date_sub("sale_day", "horizon"), "inputs": inputs}
        ).drop("past", "own")

    def input_places(self) -> np.ndarray:
        """Return, for each horizon, the indices of ``inputs`` in the concatenation of ``past`` and ``own``."""
        lag_idx = np.arange(self.window_days * self.day_width)
        own_idx = np.arange(self.width - len(self._own), self.width)
        return np.array(
            [
                np.append(lag_idx + offset * self.day_width, own_idx)
                for offset in range(self.days_ahead)
            ]
        )

    def emphasis(self) -> np.ndarray:
        """Return each input's scale. A feature barely varies within a window, so the scales of its lags sum to 1."""
        day_scales = np.append(1, np.full(len(self.features), 1 / self.window_days))
        return np.append(np.tile(day_scales, self.window_days), np.ones(len(self._own)))

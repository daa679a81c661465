"""Per-series seasonal ARIMA, used as the statistical baseline for the global forecasters.

Each series has one row per calendar day, so group sizes are not skewed by sales volume and a series fits in one task.
"""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.operators.history import History
from demandlake.operators.joins import repartition_across_cores
from demandlake.schemas import SERIES_KEYS, to_ddl
from demandlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

SEASONAL_PERIOD = 7
N_ITERATIONS = 20

# Each order enables one lag polynomial 1 + c B^lag. Computing residuals multiplies (1) or divides (-1) by it.
LAG_FACTORS = {
    "ar_order": (1, 1),
    "ma_order": (1, -1),
    "seasonal_ar_order": (SEASONAL_PERIOD, 1),
    "seasonal_ma_order": (SEASONAL_PERIOD, -1),
}
CANDIDATE_ORDERS = np.array(list(product((0, 1), repeat=len(LAG_FACTORS))))

# Keeps every model stationary and invertible.
MAX_COEFFICIENT = 0.98


def _apply_lag(values: np.ndarray, lag: int) -> np.ndarray:
    shifted = np.zeros_like(values)
    shifted[:, lag:] = values[:, :-lag]
    return shifted


def _apply_lag_filter(
    values: np.ndarray, coefficient: np.ndarray, lag: int, power: int
) -> np.ndarray:
    """Multiply or divide each row by its lag polynomial, using 1 / (1 + x) = (1 - x)(1 + x^2)(1 + x^4)..."""
    coefficient = power * coefficient[:, None]
    values = values + coefficient * _apply_lag(values, lag)
    while power < 0 and (lag := 2 * lag) < values.shape[1]:
        coefficient = coefficient**2
        values = values + coefficient * _apply_lag(values, lag)
    return values


def _apply_arma_filter(
    values: np.ndarray, coefficients: np.ndarray, direction: int
) -> np.ndarray:
    """Convert differences to residuals (``direction`` 1) or the reverse (-1), for each row of coefficients."""
    for coefficient, (lag, power) in zip(coefficients.T, LAG_FACTORS.values()):
        values = _apply_lag_filter(values, coefficient, lag, power * direction)
    return values


def fit_best_order(differences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the orders and coefficients with the lowest AIC, or zeros if the input is too short or all zero.

    All candidate orders are fitted together, minimizing the conditional sum of squares with damped Gauss-Newton steps.
    """
    coefficients = np.zeros(CANDIDATE_ORDERS.shape)
    damping = np.full(len(CANDIDATE_ORDERS), 0.1)
    if len(differences) <= 2 * len(LAG_FACTORS) or not differences.any():
        return CANDIDATE_ORDERS[0], coefficients[0]
    residuals = np.tile(differences, (len(CANDIDATE_ORDERS), 1))
    for _ in range(N_ITERATIONS):
        terms = zip(coefficients.T, LAG_FACTORS.values())
        jacobian = [
            power * _apply_lag(_apply_lag_filter(residuals, coef, lag, -1), lag)
            for coef, (lag, power) in terms
        ]
        jacobian = np.stack(jacobian, axis=1) * CANDIDATE_ORDERS[:, :, None]
        sse = (residuals**2).sum(axis=1)
        hessian = jacobian @ jacobian.mT + (damping * sse)[:, None, None] * np.eye(
            len(LAG_FACTORS)
        )
        steps = np.linalg.solve(hessian, jacobian @ residuals[:, :, None])[:, :, 0]
        new_coefficients = np.clip(
            coefficients - steps, -MAX_COEFFICIENT, MAX_COEFFICIENT
        )
        new_residuals = _apply_arma_filter(differences[None], new_coefficients, 1)
        improved = (new_residuals**2).sum(axis=1) < sse
        coefficients[improved], residuals[improved] = (
            new_coefficients[improved],
            new_residuals[improved],
        )
        damping *= np.where(improved, 0.5, 5)
    best = np.argmin(
        len(differences) * np.log((residuals**2).mean(axis=1))
        + 2 * CANDIDATE_ORDERS.sum(axis=1)
    )
    return CANDIDATE_ORDERS[best], coefficients[best]


def _forecast_series(units: np.ndarray, n_days: int) -> tuple[np.ndarray, np.ndarray]:
    observed = np.pad(
        units.astype(float), (max(0, SEASONAL_PERIOD + 1 - len(units)), 0)
    )
    differences = np.diff(observed[SEASONAL_PERIOD:] - observed[:-SEASONAL_PERIOD])
    orders, coefficients = fit_best_order(differences)
    residuals = _apply_arma_filter(differences[None], coefficients[None], 1)
    extended_differences = _apply_arma_filter(
        np.pad(residuals, ((0, 0), (0, n_days))), coefficients[None], -1
    )
    series = observed.tolist()
    for difference in extended_differences[0, len(differences) :]:
        series.append(
            difference
            + series[-1]
            + series[-SEASONAL_PERIOD]
            - series[-SEASONAL_PERIOD - 1]
        )
    return np.array(series[len(observed) :]), orders


def forecast(units: np.ndarray, n_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the forecast for the next ``n_days`` and the selected orders, using first and seasonal differencing.

    The days before the series are backcast first; otherwise the model would fit the first week's noise as seasonality.
    """
    backcast, _ = _forecast_series(units[::-1], SEASONAL_PERIOD + 1)
    return _forecast_series(np.concatenate([backcast[::-1], units]), n_days)


def _forecast_holdout(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("sale_day")
    test_days = days[~days.is_train].drop(columns="is_train")
    predictions, orders = forecast(
        days.actuals[days.is_train].to_numpy(), len(test_days)
    )
    return test_days.assign(
        predictions=np.maximum(predictions, 0), **dict(zip(LAG_FACTORS, orders))
    )


def hold_out(history: History) -> DataFrame:
    """Forecast all test days of a daily history from each series' last training day, and add the selected orders."""
    daily_df = history.periods.select(
        *SERIES_KEYS,
        "sale_day",
        F.expr("units AS actuals"),
        history.is_train.alias("is_train"),
    )
    schema = to_ddl(
        {
            **dict(daily_df.drop("is_train").dtypes),
            "predictions": "double",
            **dict.fromkeys(LAG_FACTORS, "int"),
        }
    )
    return (
        repartition_across_cores(daily_df, *SERIES_KEYS)
        .groupBy(*SERIES_KEYS)
        .applyInPandas(_forecast_holdout, schema)
    )

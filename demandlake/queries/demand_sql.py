"""The demand series queries in DuckDB SQL."""

from demandlake.queries.cabinets_sql import ACTIVE_DAYS
from demandlake.queries.ingest_sql import LOAD_HOLIDAY_DAYS, LOAD_WEATHER_DAILY

DATED_LINES = """cabinet_transactions
WHERE device_name IS NOT NULL AND barcode IS NOT NULL AND sold_at IS NOT NULL"""
UNITS = "sum(coalesce(total_count, 0))::BIGINT"

_LAST_SUNDAY = "(SELECT max(sold_at)::DATE - dayofweek(max(sold_at))::INT FROM cabinet_transactions)"

HOURLY_DEMAND = f"""
SELECT device_name, barcode, date_trunc('hour', sold_at) AS hour_start, {UNITS} AS units
FROM {DATED_LINES} GROUP BY ALL"""

DAILY_DEMAND = f"""
WITH sales AS (
  SELECT device_name, barcode, sold_at::DATE AS sale_day, {UNITS} AS units FROM {DATED_LINES} GROUP BY ALL),
starts AS (SELECT device_name, barcode, min(sale_day) AS first_day FROM sales GROUP BY ALL),
calendar AS (
  SELECT device_name, barcode,
         unnest(generate_series(first_day, {_LAST_SUNDAY}, INTERVAL 1 DAY))::DATE AS sale_day
  FROM starts)
SELECT device_name, barcode, sale_day, coalesce(units, 0) AS units
FROM calendar LEFT JOIN sales USING (device_name, barcode, sale_day)"""

CHRONOLOGICAL_SPLIT = f"""
SELECT device_name, barcode, sale_day,
       (row_number() OVER (PARTITION BY device_name, barcode ORDER BY sale_day))::INT AS day_no, units,
       if(day_no <= 85 * count(*) OVER (PARTITION BY device_name, barcode) // 100, 'train', 'test') AS split_name
FROM ({DAILY_DEMAND})"""

SPARSITY_SCREEN = f"""
WITH long_lived AS (
  SELECT device_name, barcode FROM {DATED_LINES} GROUP BY device_name, barcode HAVING {ACTIVE_DAYS} >= 30),
periods AS (
  SELECT device_name, barcode, split_name, max(n) AS modal, sum(n) AS n_days
  FROM (SELECT device_name, barcode, split_name, units, count(*) AS n
        FROM ({CHRONOLOGICAL_SPLIT}) JOIN long_lived USING (device_name, barcode) GROUP BY ALL)
  GROUP BY ALL)
SELECT device_name, barcode, (a.n_days + b.n_days)::INT AS n_days,
       a.modal / a.n_days AS train_modal_share, b.modal / b.n_days AS test_modal_share,
       100 * a.modal <= 75 * a.n_days AND 100 * b.modal <= 78 * b.n_days AS passes
FROM periods a JOIN periods b USING (device_name, barcode)
WHERE a.split_name = 'train' AND b.split_name = 'test'"""

WEEKLY_DEMAND_FEATURES = f"""
SELECT device_name, barcode, week_end, year(week_end)::INT AS cal_year, month(week_end)::INT AS cal_month,
       day(week_end)::INT AS day_of_month, weekofyear(week_end)::INT AS iso_week,
       round(sin(2 * pi() * cal_month / 12), 9) AS month_sin,
       round(cos(2 * pi() * cal_month / 12), 9) AS month_cos, units
FROM (SELECT device_name, barcode, sale_day + (7 - isodow(sale_day))::INT AS week_end,
             sum(units)::BIGINT AS units
      FROM ({DAILY_DEMAND}) GROUP BY ALL)"""


def _calendar_features_sql(day: str) -> str:
    return f"""
year({day})::INT AS cal_year, month({day})::INT AS cal_month, weekofyear({day})::INT AS iso_week,
day({day})::INT AS day_of_month, (isodow({day}) - 1)::INT AS week_day, (week_day >= 5)::INT AS is_weekend,
round(sin(2 * pi() * cal_month / 12), 9) AS month_sin, round(cos(2 * pi() * cal_month / 12), 9) AS month_cos,
round(sin(2 * pi() * day_of_month / 365), 9) AS day_sin, round(cos(2 * pi() * day_of_month / 365), 9) AS day_cos"""


HOURLY_DEMAND_FEATURES = f"""
SELECT device_name, barcode, hour_start, {_calendar_features_sql("hour_start")}, hour(hour_start)::INT AS sale_hour,
       round(sin(2 * pi() * sale_hour / 8760), 9) AS hour_sin,
       round(cos(2 * pi() * sale_hour / 8760), 9) AS hour_cos, units
FROM ({HOURLY_DEMAND})"""


def _daily_features_sql(source_sql: str, extra_columns: str = "") -> str:
    return f"""
SELECT d.device_name, barcode, sale_day, {_calendar_features_sql("sale_day")},
       coalesce(w.temperature, 9999) AS temperature, coalesce(w.humidity, 9999) AS humidity,
       (h.country IS NOT NULL)::INT AS is_holiday {extra_columns}
FROM ({source_sql}) d
LEFT JOIN (SELECT device_name, min(new_location) AS country FROM cabinet_transactions GROUP BY ALL) c
  ON c.device_name = d.device_name
LEFT JOIN ({LOAD_WEATHER_DAILY}) w ON w.country = c.country AND w.weather_date = sale_day
LEFT JOIN ({LOAD_HOLIDAY_DAYS}) h ON h.country = c.country AND h.month_day = strftime(sale_day, '%m-%d')"""


DAILY_SERIES_FEATURES = _daily_features_sql(DAILY_DEMAND, ", units")

FUTURE_CALENDAR = _daily_features_sql(
    f"""
SELECT device_name, barcode, {_LAST_SUNDAY} + unnest(range(1, 8))::INT AS sale_day
FROM (SELECT DISTINCT device_name, barcode FROM {DATED_LINES} AND sold_at::DATE <= {_LAST_SUNDAY})"""
)


def _min_max_scale_sql(column: str, fit_condition: str) -> str:
    min_expr, max_expr = (
        f"{agg_func}({column}) FILTER ({fit_condition}) OVER (PARTITION BY device_name, barcode)"
        for agg_func in ("min", "max")
    )
    return f"({column} - {min_expr}) / if({max_expr} = {min_expr}, 1, {max_expr} - {min_expr})"


def _sliding_windows_sql(scaled_series_sql: str, length: int) -> str:
    return f"""
SELECT device_name, barcode, sale_day, split_name,
       list(step) OVER (PARTITION BY device_name, barcode ORDER BY sale_day
                        ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING) AS history, label
FROM ({scaled_series_sql}) QUALIFY len(history) = {length} AND label IS NOT NULL"""


_IS_TRAIN_SPLIT = "split_name = 'train'"
_STEP_FEATURES = (
    "cal_year cal_month iso_week day_of_month week_day is_weekend month_sin month_cos day_sin day_cos "
    "temperature humidity is_holiday units"
).split()

UNIVARIATE_WINDOWS = _sliding_windows_sql(
    f"""SELECT *, {_min_max_scale_sql("units", f"{_IS_TRAIN_SPLIT} AND day_no > 7")} AS label, label AS step
        FROM ({CHRONOLOGICAL_SPLIT})""",
    7,
)

MULTIVARIATE_WINDOWS = _sliding_windows_sql(
    f"""SELECT *, {_min_max_scale_sql("units", _IS_TRAIN_SPLIT)} AS label,
               [{", ".join(_min_max_scale_sql(column, _IS_TRAIN_SPLIT) for column in _STEP_FEATURES)}] AS step
        FROM ({DAILY_SERIES_FEATURES})
        JOIN ({CHRONOLOGICAL_SPLIT}) USING (device_name, barcode, sale_day, units)
        JOIN ({SPARSITY_SCREEN}) USING (device_name, barcode) WHERE passes""",
    14,
)

EXPANDING_FOLDS = f"""
WITH days AS (
  SELECT *, count(*) OVER (PARTITION BY device_name, barcode) AS n FROM ({CHRONOLOGICAL_SPLIT})),
folds AS (
  SELECT *, (n // 4)::INT AS test_days, (n - (4 - fold) * test_days)::INT AS train_days,
         day_no > train_days AND day_no <= train_days + test_days AS tested
  FROM (SELECT *, unnest([1, 2, 3]) AS fold FROM days WHERE n >= 4))
SELECT device_name, barcode, fold, train_days, test_days,
       min(sale_day) FILTER (tested) AS test_start, max(sale_day) FILTER (tested) AS test_end,
       (sum(units) FILTER (day_no <= train_days))::BIGINT AS train_units,
       (sum(units) FILTER (tested))::BIGINT AS test_units
FROM folds GROUP BY device_name, barcode, fold, train_days, test_days"""

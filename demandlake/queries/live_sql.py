"""DuckDB SQL for the final state of the live tables after all transactions are processed."""

from demandlake.queries.accuracy_sql import SCORED_FORECASTS
from demandlake.queries.cabinets_sql import REVENUE_CENTS
from demandlake.queries.demand_sql import DATED_LINES, UNITS
from demandlake.queries.ingest_sql import PREPARE_TRANSACTIONS
from demandlake.queries.pricing_sql import REVENUE_SHARE, TESTED_PRICES
from demandlake.queries.recommender_sql import ORDER_BASKETS

STREAM_PREPARED_LINES = (
    f"SELECT DISTINCT * EXCLUDE (week_w) FROM ({PREPARE_TRANSACTIONS})"
)

STREAM_HOURLY_DEMAND = f"""
SELECT device_name, barcode, date_trunc('hour', sold_at) AS hour_start, {UNITS} AS units,
       {REVENUE_CENTS} / 100 AS revenue
FROM {DATED_LINES} GROUP BY ALL"""

STREAM_BUNDLE_COUNTS = f"""
SELECT array_to_string(products, ' + ') AS offer, count(*) AS n_orders
FROM ({ORDER_BASKETS}) WHERE basket_kind = 'bundle' GROUP BY ALL"""

STREAM_PRICE_SHARES = f"""
SELECT device_name, product_name, price, demand, {REVENUE_SHARE} AS revenue_share FROM ({TESTED_PRICES})"""

STREAM_FORECAST_MONITOR = f"""
SELECT model_name, device_name, week_end, sum(predictions) AS predicted_units,
       sum(actuals)::BIGINT AS actual_units, sum(abs(actuals - predictions)) AS absolute_error
FROM ({SCORED_FORECASTS}) GROUP BY ALL"""

DAILY_DEMAND_REFRESH = f"""
SELECT device_name, barcode, sold_at::DATE AS sale_day, {UNITS} AS units, count(*) AS n_lines,
       max(received_at) AS last_received_at
FROM {DATED_LINES} GROUP BY ALL"""

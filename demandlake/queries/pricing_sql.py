"""The pricing queries in DuckDB SQL."""

from demandlake.queries.cabinets_sql import forecastable_cabinets_sql
from demandlake.queries.demand_sql import UNITS
from demandlake.queries.ingest_sql import with_prepared_transactions

REVENUE_SHARE = """round(price * 100) * demand
  / nullif(sum(round(price * 100) * demand) OVER (PARTITION BY device_name, product_name), 0)"""

TESTED_PRICES = f"""
SELECT device_name, product_name, price, {UNITS} AS demand,
       (count(*) OVER (PARTITION BY device_name, product_name))::INT AS n_prices
FROM cabinet_transactions WHERE device_name IS NOT NULL AND product_name IS NOT NULL AND price IS NOT NULL
GROUP BY device_name, product_name, price QUALIFY n_prices >= 2"""

PRICE_ARMS = f"""
WITH products AS (
  SELECT device_name, product_name, {UNITS} AS product_demand,
         avg(product_demand) OVER (PARTITION BY device_name) AS cabinet_mean_demand
  FROM cabinet_transactions WHERE product_name IS NOT NULL GROUP BY device_name, product_name)
SELECT device_name, product_name, price, demand, product_demand, cabinet_mean_demand, n_prices
FROM ({TESTED_PRICES}) JOIN products USING (device_name, product_name)
WHERE product_demand > cabinet_mean_demand"""

PRICE_PRIORS = f"""
WITH arms AS (
  SELECT *, greatest(demand, 0)::DOUBLE AS d, sum(d) OVER product AS total, min(d) OVER product AS lowest,
         exp(avg(ln(greatest(d, 1))) OVER product) AS geometric_mean
  FROM ({PRICE_ARMS}) WINDOW product AS (PARTITION BY device_name, product_name))
SELECT device_name, product_name, price, demand,
       unnest(['uniform', 'mean_based', 'informative_priors', 'exponential']) AS prior_method,
       unnest([1, total / n_prices, 1 + d, if(lowest = 0, 0, geometric_mean)]) AS alpha,
       unnest([1, 1, 1 + total - d, 1]) AS beta
FROM arms"""

PRICE_REVENUE_JOB = with_prepared_transactions(
    f"""SELECT device_name, product_name, price, demand, {REVENUE_SHARE} AS optimal_price_prob
        FROM ({PRICE_ARMS}) SEMI JOIN ({forecastable_cabinets_sql(30)}) USING (device_name)""",
    start_date="2022-01-01",
)

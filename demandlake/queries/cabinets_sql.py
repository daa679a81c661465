"""The cabinet queries in DuckDB SQL."""

REVENUE_CENTS = "sum(coalesce(round(total_sum_euro * 100)::BIGINT, 0))::BIGINT"
ACTIVE_DAYS = "((epoch_us(max(sold_at)) - epoch_us(min(sold_at))) // 86400000000)::INT"

TOP_CABINETS = f"""
SELECT device_name, {REVENUE_CENTS} / 100 AS revenue,
       (row_number() OVER (ORDER BY {REVENUE_CENTS} DESC, device_name))::INT AS revenue_rank
FROM cabinet_transactions WHERE device_name IS NOT NULL GROUP BY device_name
QUALIFY revenue_rank <= 20 * count(*) OVER () // 100"""


def _long_lived_products_sql(min_days: int) -> str:
    return f"""
SELECT device_name, barcode, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at,
       {ACTIVE_DAYS} AS active_days
FROM cabinet_transactions WHERE device_name IS NOT NULL AND barcode IS NOT NULL
GROUP BY device_name, barcode HAVING active_days >= {min_days}"""


def forecastable_cabinets_sql(min_days: int) -> str:
    return f"""
SELECT device_name, revenue, revenue_rank, count(*) AS long_lived_products
FROM ({TOP_CABINETS}) JOIN ({_long_lived_products_sql(min_days)}) USING (device_name) GROUP BY ALL HAVING count(*) >= 3"""


PRODUCT_ACTIVE_DAYS = _long_lived_products_sql(180)

FORECASTABLE_CABINETS = forecastable_cabinets_sql(180)

CABINETS_ABOVE_MEAN = f"""
SELECT device_name, cents / 100 AS revenue, avg(cents) OVER () / 100 AS mean_revenue
FROM (SELECT device_name, {REVENUE_CENTS} AS cents FROM cabinet_transactions
      WHERE device_name IS NOT NULL AND sold_at >= TIMESTAMP '2022-01-01' GROUP BY device_name)
QUALIFY cents * count(*) OVER () >= sum(cents) OVER ()"""

SERIES_DIRECTORY = """
WITH operators AS (
  SELECT device_name, last(organization_id ORDER BY sold_at NULLS FIRST, line_id) AS organization_id
  FROM cabinet_transactions WHERE organization_id IS NOT NULL GROUP BY device_name),
names AS (
  SELECT device_name, barcode,
         first(product_name ORDER BY sold_at NULLS FIRST, line_id)
           FILTER (product_name IS NOT NULL) AS product_name
  FROM cabinet_transactions WHERE device_name IS NOT NULL AND barcode IS NOT NULL GROUP BY ALL)
SELECT device_name, barcode, product_name, organization_id FROM names LEFT JOIN operators USING (device_name)"""

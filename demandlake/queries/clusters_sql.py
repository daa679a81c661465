"""The cabinet feature queries in DuckDB SQL."""

from demandlake.queries.cabinets_sql import ACTIVE_DAYS, REVENUE_CENTS
from demandlake.queries.demand_sql import UNITS
from demandlake.queries.recommender_sql import PURCHASES

_GROUP_KEYS = (
    "device_name, name_clean, category, new_location, location_name, segment_1"
)

TOP_PRODUCTS_PER_CABINET = f"""
SELECT device_name, barcode, {REVENUE_CENTS} / 100 AS revenue,
       (row_number() OVER (PARTITION BY device_name ORDER BY {REVENUE_CENTS} DESC, barcode))::INT AS revenue_rank
FROM ({PURCHASES}) WHERE device_name IS NOT NULL AND barcode IS NOT NULL GROUP BY device_name, barcode
QUALIFY revenue_rank <= 30 * count(*) OVER (PARTITION BY device_name) // 100"""

CLUSTER_FEATURES = f"""
WITH kept AS (
  SELECT * FROM ({PURCHASES}) SEMI JOIN ({TOP_PRODUCTS_PER_CABINET}) USING (device_name, barcode)),
ages AS (SELECT device_name, {ACTIVE_DAYS} AS cab_age FROM kept GROUP BY device_name)
SELECT {_GROUP_KEYS}, avg(price_euro) AS mean_price, {UNITS} AS units, {REVENUE_CENTS} / 100 AS revenue, cab_age
FROM kept JOIN ages USING (device_name)
WHERE name_clean || category || new_location || location_name || segment_1 IS NOT NULL GROUP BY ALL"""


def _min_max_scale_sql(column: str) -> str:
    min_expr = f"min({column}) OVER ()"
    max_expr = f"max({column}) OVER ()"
    return f"coalesce(({column} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 0)"


def _flags(column: str) -> str:
    return f"[(v = {column})::INT FOR v IN all_{column}]"


CLUSTER_FEATURES_ENCODED = f"""
WITH features AS MATERIALIZED ({CLUSTER_FEATURES}),
with_values AS (
  SELECT *, (SELECT list_sort(list(DISTINCT category)) FROM features) AS all_category,
         (SELECT list_sort(list(DISTINCT new_location)) FROM features) AS all_new_location,
         (SELECT list_sort(list(DISTINCT segment_1)) FROM features) AS all_segment_1
  FROM features)
SELECT {_GROUP_KEYS}, round({_min_max_scale_sql("mean_price")}, 9) AS price_scaled, {_min_max_scale_sql("units")} AS units_scaled,
       {_min_max_scale_sql("revenue")} AS revenue_scaled, {_min_max_scale_sql("cab_age")} AS age_scaled,
       (dense_rank() OVER (ORDER BY device_name) - 1)::INT AS device_code,
       (dense_rank() OVER (ORDER BY name_clean) - 1)::INT AS name_code,
       (dense_rank() OVER (ORDER BY location_name) - 1)::INT AS location_code,
       {_flags("category")} || {_flags("new_location")} || {_flags("segment_1")} AS one_hot
FROM with_values"""

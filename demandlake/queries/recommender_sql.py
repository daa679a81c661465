"""The recommender queries in DuckDB SQL. Neighbours are found by brute-force pairwise comparison."""

from demandlake.queries.cabinets_sql import ACTIVE_DAYS, REVENUE_CENTS
from demandlake.queries.ingest_sql import with_prepared_transactions

PURCHASES = """
SELECT * FROM cabinet_transactions
WHERE order_status = 'DONE' AND customer_id <> 'non_customer_id'
  AND category IS DISTINCT FROM 'uncategorized' AND cabinet_ranking IS DISTINCT FROM 1000000"""

_NAMED_PURCHASES = f"({PURCHASES} AND name_clean <> '')"
_ATTRIBUTES = "category, new_location, location_name, segment_1, product_type_clean"
_PROFILE_KEYS = f"name_clean, {_ATTRIBUTES}"

RECOMMENDER_ROWS = f"""
SELECT line_id, order_id, sold_at, device_name, customer_id, barcode, name_clean, category, total_sum_euro,
       if(name_clean = '', 0, 1) AS engagement
FROM ({PURCHASES})"""

RECENT_ASSORTMENT = f"""
SELECT device_name, name_clean, window_start, count(*) AS n_lines, {REVENUE_CENTS} / 100 AS revenue
FROM {_NAMED_PURCHASES}
JOIN (SELECT device_name, max(sold_at) - to_days(30 * {ACTIVE_DAYS} // 100) AS window_start
      FROM {_NAMED_PURCHASES} GROUP BY device_name) USING (device_name)
WHERE sold_at >= window_start GROUP BY ALL"""

ORDER_BASKETS = f"""
SELECT order_id, list_sort(list(DISTINCT name_clean)) AS products, len(products)::INT AS n_products,
       CASE WHEN n_products = 1 THEN 'single' WHEN n_products <= 5 THEN 'bundle' ELSE 'oversize' END
         AS basket_kind
FROM {_NAMED_PURCHASES} WHERE order_id IS NOT NULL GROUP BY order_id"""

BUNDLE_INTERACTIONS = f"""
WITH kinds AS (SELECT * FROM {_NAMED_PURCHASES} LEFT JOIN ({ORDER_BASKETS}) USING (order_id))
SELECT customer_id, order_id, array_to_string(list_sort(list(DISTINCT name_clean)), ' + ') AS offer,
       count(DISTINCT name_clean)::INT AS n_products
FROM kinds WHERE basket_kind = 'bundle' GROUP BY customer_id, order_id
UNION ALL
SELECT DISTINCT customer_id, NULL, name_clean, 1 FROM kinds WHERE basket_kind = 'single' OR order_id IS NULL"""

POPULAR_OFFERS = f"""
WITH counts AS (SELECT offer, count(*) AS interactions FROM ({BUNDLE_INTERACTIONS}) GROUP BY offer)
SELECT *, (SELECT floor(round(quantile_cont(interactions, 0.8), 3))::BIGINT FROM counts) AS threshold
FROM counts WHERE interactions >= threshold"""

_MATRIX_CELLS = f"""
SELECT DISTINCT offer, customer_id FROM ({BUNDLE_INTERACTIONS}) JOIN ({POPULAR_OFFERS}) USING (offer)"""

INTERACTION_MATRIX = f"""
SELECT *, dense_rank() OVER (ORDER BY offer) - 1 AS offer_index,
       dense_rank() OVER (ORDER BY customer_id) - 1 AS customer_index
FROM ({_MATRIX_CELLS})"""

MATRIX_SPARSITY = f"""
SELECT count(DISTINCT offer) AS n_offers, count(DISTINCT customer_id) AS n_customers, count(*) AS n_filled,
       1 - n_filled / nullif(n_offers * n_customers, 0) AS sparsity
FROM ({_MATRIX_CELLS})"""

OFFER_OVERLAPS = f"""
WITH cells AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY offer) AS n FROM ({_MATRIX_CELLS}))
SELECT a.offer, b.offer AS neighbour, count(*) / (a.n + b.n - count(*)) AS similarity,
       round(1 - count(*) / sqrt(a.n * b.n), 9) AS distance
FROM cells a JOIN cells b ON a.customer_id = b.customer_id AND a.offer <> b.offer
GROUP BY a.offer, b.offer, a.n, b.n"""

RANKED_BY_CUSTOMERS = f"""
SELECT offer, neighbour, similarity,
       (row_number() OVER (PARTITION BY offer ORDER BY similarity DESC, neighbour))::INT AS neighbour_rank
FROM ({OFFER_OVERLAPS})"""

JACCARD_NEIGHBOURS = f"{RANKED_BY_CUSTOMERS} QUALIFY neighbour_rank <= 10"

COSINE_NEIGHBOURS = f"""
SELECT offer, neighbour, distance, avg(place) OVER (PARTITION BY offer, distance) AS neighbour_rank
FROM (SELECT *, row_number() OVER (PARTITION BY offer ORDER BY distance, neighbour) AS place
      FROM ({OFFER_OVERLAPS}))
WHERE place <= 10"""


def _tercile_label_sql(measure: str) -> str:
    is_low, is_at_most_medium = (
        f"{measure} <= quantile_cont({measure}, {n} / 3) OVER () + 1e-9" for n in (1, 2)
    )
    return f"CASE WHEN {is_low} THEN 'low' WHEN {is_at_most_medium} THEN 'medium' WHEN {measure} IS NOT NULL THEN 'high' END"


PRODUCT_TERCILE_LABELS = f"""
SELECT name_clean, mean_price, n_orders,
       {_tercile_label_sql("mean_cents")} AS price_label, {_tercile_label_sql("n_orders")} AS frequency_label
FROM (SELECT name_clean, avg(price_euro) AS mean_price, count(DISTINCT order_id) AS n_orders,
             sum(round(price_euro * 100)) / count(price_euro) AS mean_cents
      FROM {_NAMED_PURCHASES} GROUP BY name_clean)"""

CONTENT_PROFILES = f"""
SELECT {_PROFILE_KEYS}, avg(price_euro) AS mean_price, price_label, frequency_label
FROM {_NAMED_PURCHASES} JOIN ({PRODUCT_TERCILE_LABELS}) USING (name_clean)
WHERE category || new_location || location_name || segment_1 || product_type_clean IS NOT NULL
GROUP BY ALL"""

CONTENT_TERM_WEIGHTS = rf"""
WITH profiles AS MATERIALIZED ({CONTENT_PROFILES}),
words AS (
  SELECT {_PROFILE_KEYS},
         unnest(regexp_extract_all(lower(concat_ws(' ', {_ATTRIBUTES}, price_label, frequency_label)),
                                   '[\pL\pN_][\pL\pN_]+')) AS term
  FROM profiles),
unscaled AS (
  SELECT {_PROFILE_KEYS}, term,
         count(*) * (ln((1 + (SELECT count(*) FROM profiles)) / (1 + count(*) OVER (PARTITION BY term))) + 1)
           AS w
  FROM words WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY {_PROFILE_KEYS}, term)
SELECT {_PROFILE_KEYS}, term, w / sqrt(sum(w * w) OVER (PARTITION BY {_PROFILE_KEYS})) AS weight FROM unscaled"""

RANKED_BY_CONTENT = f"""
WITH numbered AS (SELECT {_PROFILE_KEYS}, row_number() OVER (ORDER BY {_PROFILE_KEYS}) AS id FROM ({CONTENT_PROFILES})),
weights AS MATERIALIZED (SELECT * FROM ({CONTENT_TERM_WEIGHTS}) JOIN numbered USING ({_PROFILE_KEYS})),
cosines AS (
  SELECT a.name_clean, b.name_clean AS neighbour, b.id, sum(a.weight * b.weight) AS cosine
  FROM weights a JOIN weights b ON a.term = b.term AND a.name_clean <> b.name_clean
  WHERE a.id IN (SELECT min(id) FROM numbered GROUP BY name_clean) GROUP BY ALL)
SELECT *,
       (row_number() OVER (PARTITION BY name_clean ORDER BY similarity DESC, neighbour))::INT AS neighbour_rank
FROM (SELECT name_clean, neighbour, round(max(cosine), 9) AS similarity FROM cosines GROUP BY ALL)
WHERE similarity > 0"""

CONTENT_NEIGHBOURS = f"{RANKED_BY_CONTENT} QUALIFY neighbour_rank <= 5"

HYBRID_NEIGHBOURS = f"""
WITH entries AS (
  SELECT name_clean, neighbour, coalesce(i.place, c.place) AS place,
         CASE WHEN c.place IS NULL THEN 2 WHEN i.place IS NULL THEN 3 ELSE 1 END AS kind
  FROM (SELECT offer AS name_clean, neighbour, neighbour_rank AS place FROM ({JACCARD_NEIGHBOURS})) i
  FULL JOIN (SELECT name_clean, neighbour, neighbour_rank AS place FROM ({RANKED_BY_CONTENT})
             WHERE neighbour_rank <= 10) c USING (name_clean, neighbour)),
kept AS (
  SELECT *, 10 - count(*) FILTER (kind = 1) OVER (PARTITION BY name_clean) AS m FROM entries
  WHERE name_clean IN (SELECT offer FROM ({POPULAR_OFFERS})) AND name_clean IN (SELECT name_clean FROM {_NAMED_PURCHASES})
  QUALIFY row_number() OVER (PARTITION BY name_clean, kind ORDER BY place)
          <= [10, round(0.6 * m), round(0.4 * m)][kind])
SELECT name_clean, neighbour,
       (row_number() OVER (PARTITION BY name_clean ORDER BY kind, place))::INT AS neighbour_rank,
       ['both', 'item', 'content'][kind] AS source
FROM kept"""

CUSTOMER_RECOMMENDATIONS_JOB = with_prepared_transactions(f"""
WITH owned AS MATERIALIZED (SELECT DISTINCT customer_id, name_clean FROM {_NAMED_PURCHASES}),
proposed AS (
  SELECT customer_id, neighbour AS offer, count(*) AS votes, min(neighbour_rank) AS best_rank,
         first(name_clean ORDER BY neighbour_rank, name_clean) AS because_of
  FROM owned JOIN ({HYBRID_NEIGHBOURS}) USING (name_clean) GROUP BY customer_id, neighbour)
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY votes DESC, best_rank, offer))::INT AS rec_rank,
       offer, votes, best_rank, because_of
FROM proposed JOIN (SELECT customer_id, list(name_clean) AS products FROM owned GROUP BY ALL) USING (customer_id)
WHERE NOT list_contains(products, offer) AND NOT list_has_all(products, string_split(offer, ' + '))
QUALIFY rec_rank <= 10""")

RECOMMENDATION_DIVERSITY = f"""
WITH entries AS (
  SELECT 'collaborative' AS strategy, offer AS name_clean, neighbour FROM ({JACCARD_NEIGHBOURS})
  UNION ALL SELECT 'content', name_clean, neighbour FROM ({RANKED_BY_CONTENT}) WHERE neighbour_rank <= 10
  UNION ALL SELECT 'hybrid', name_clean, neighbour FROM ({HYBRID_NEIGHBOURS}))
SELECT strategy, count(DISTINCT neighbour) AS n_offers, count(DISTINCT product) AS n_products
FROM (SELECT *, unnest(string_split(neighbour, ' + ')) AS product FROM entries
      WHERE name_clean IN (SELECT offer FROM ({POPULAR_OFFERS})) AND name_clean IN (SELECT name_clean FROM {_NAMED_PURCHASES}))
GROUP BY strategy"""

TOP_TAIL_PRODUCTS = f"""
WITH ranked AS (
  SELECT *, round(revenue * 100)::BIGINT AS cents, count(*) OVER (PARTITION BY device_name) AS n,
         row_number() OVER (PARTITION BY device_name ORDER BY revenue DESC, name_clean) AS from_top,
         row_number() OVER (PARTITION BY device_name ORDER BY revenue, name_clean) AS from_bottom
  FROM ({RECENT_ASSORTMENT})),
tops AS (
  SELECT *, sum(cents) OVER (PARTITION BY device_name) AS total FROM ranked
  WHERE n >= 5 AND from_top <= 35 * n // 100)
SELECT t.device_name, t.from_top::INT AS product_rank, t.name_clean AS top_product, t.revenue,
       t.cents / total AS weight, round_even(10 * t.cents / total, 0)::INT AS quota,
       b.name_clean AS tail_product, sum(quota) OVER (PARTITION BY t.device_name) >= 7 AS quota_ok
FROM tops t JOIN ranked b ON b.device_name = t.device_name AND b.from_bottom = t.from_top WHERE total > 0"""

_METHOD_NEIGHBOURS = f"""
SELECT 'jaccard' AS method, offer AS name_clean, neighbour FROM ({JACCARD_NEIGHBOURS})
UNION ALL SELECT 'cosine', offer, neighbour FROM ({COSINE_NEIGHBOURS})
UNION ALL SELECT 'content', name_clean, neighbour FROM ({RANKED_BY_CONTENT} QUALIFY neighbour_rank <= 10)
UNION ALL SELECT 'hybrid', name_clean, neighbour FROM ({HYBRID_NEIGHBOURS})"""

RECOMMENDER_BACKTEST_JOB = f"""
WITH dated AS MATERIALIZED (
  SELECT *, sold_at::DATE - min(sold_at::DATE) OVER ()
            < 85 * (max(sold_at::DATE) OVER () - min(sold_at::DATE) OVER () + 1) // 100 AS trains
  FROM {_NAMED_PURCHASES} WHERE sold_at IS NOT NULL),
neighbours AS MATERIALIZED (
  WITH cabinet_transactions AS (SELECT * FROM dated WHERE trains) SELECT * FROM ({_METHOD_NEIGHBOURS})),
suggested AS (
  SELECT method, name_clean, flatten(list(string_split(neighbour, ' + ') || [neighbour])) AS names
  FROM neighbours GROUP BY ALL),
bought AS (SELECT customer_id, name_clean, bool_or(trains) AS known FROM dated GROUP BY ALL),
cases AS (
  SELECT name_clean, tried FROM bought
  JOIN (SELECT customer_id, list(name_clean) AS tried FROM bought WHERE NOT known GROUP BY ALL) USING (customer_id)
  WHERE known)
SELECT method, count(tried) AS n_cases, count(names) AS n_covered,
       count(*) FILTER (list_has_any(names, tried)) AS n_hits, n_hits / nullif(n_cases, 0) AS hit_rate
FROM (SELECT unnest(['jaccard', 'cosine', 'content', 'hybrid']) AS method) LEFT JOIN cases ON true
LEFT JOIN suggested USING (method, name_clean) GROUP BY method"""

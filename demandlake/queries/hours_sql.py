"""The hour-of-sale queries in DuckDB SQL."""

from demandlake.queries.demand_sql import DATED_LINES

HOUR_SHARE = f"""
WITH counts AS (
  SELECT device_name, barcode, hour(sold_at) AS sale_hour, count(*) AS n FROM {DATED_LINES} GROUP BY ALL),
hours AS (
  SELECT *, unnest(range(24)) AS sale_hour FROM (SELECT DISTINCT device_name, barcode FROM counts))
SELECT device_name, barcode, sale_hour::INT AS sale_hour, coalesce(n, 0) AS n_lines,
       (n_lines + 1) / (sum(n) OVER (PARTITION BY device_name, barcode) + 24) AS sales_probability
FROM hours LEFT JOIN counts USING (device_name, barcode, sale_hour)"""

_RANKED_PREDICTIONS = """
SELECT score_id, model_name, device_name, barcode, hour(sold_at)::INT AS actual_hour,
       arg_min(h, place)::INT AS predicted_hour, max(place) FILTER (h = hour(sold_at)) AS actual_rank
FROM (SELECT *, row_number() OVER (PARTITION BY score_id
                                   ORDER BY coalesce(hour_probs[h + 1], 0) DESC, h) AS place
      FROM (SELECT *, unnest(range(24)) AS h
            FROM (SELECT DISTINCT * FROM hour_score_log WHERE sold_at IS NOT NULL AND len(hour_probs) > 0)))
GROUP BY score_id, model_name, device_name, barcode, sold_at"""

_HOUR_CLASSES = """
SELECT model_name, actual_hour AS sale_hour FROM ranked UNION SELECT model_name, predicted_hour FROM ranked"""

HOUR_HIT_SCORES = f"""
SELECT model_name, device_name, barcode, count(*) AS n_lines, avg((actual_rank = 1)::INT) AS accuracy_score,
       avg((actual_rank <= 3)::INT) AS hit_score_3, avg((actual_rank <= 5)::INT) AS hit_score_5
FROM ({_RANKED_PREDICTIONS}) WHERE device_name IS NOT NULL AND barcode IS NOT NULL GROUP BY ALL"""

HOUR_CLASSIFICATION_REPORT = f"""
WITH ranked AS ({_RANKED_PREDICTIONS}),
counts AS (
  SELECT model_name, sale_hour, count(*) FILTER (actual_hour = sale_hour) AS support,
         count(*) FILTER (predicted_hour = sale_hour) AS predicted,
         count(*) FILTER (actual_hour = sale_hour AND predicted_hour = sale_hour) AS correct,
         avg((actual_hour = predicted_hour)::INT) AS accuracy
  FROM ({_HOUR_CLASSES}) JOIN ranked USING (model_name) GROUP BY model_name, sale_hour),
scores AS (
  SELECT model_name, sale_hour, support, if(predicted = 0, 0, correct / predicted) AS precision_score,
         if(support = 0, 0, correct / support) AS recall_score,
         if(correct = 0, 0, 2 * precision_score * recall_score / (precision_score + recall_score)) AS f1_score,
         accuracy
  FROM counts)
SELECT *, avg(f1_score) OVER (PARTITION BY model_name) AS macro_f1 FROM scores"""

HOUR_CONFUSION_MATRIX = f"""
WITH ranked AS ({_RANKED_PREDICTIONS}), classes AS ({_HOUR_CLASSES})
SELECT a.model_name, a.sale_hour AS actual_hour, p.sale_hour AS predicted_hour, count(score_id) AS n_lines
FROM classes a JOIN classes p ON a.model_name = p.model_name
LEFT JOIN ranked r
  ON r.model_name = a.model_name AND r.actual_hour = a.sale_hour AND r.predicted_hour = p.sale_hour
GROUP BY ALL"""

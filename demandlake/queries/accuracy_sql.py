"""The forecast accuracy queries in DuckDB SQL."""

SCORED_FORECASTS = """
SELECT model_name, device_name, barcode, target_date AS sale_day, year(sale_day)::INT AS cal_year,
       weekofyear(sale_day)::INT AS iso_week, coalesce(sold, 0)::BIGINT AS actuals,
       greatest(predicted_units, 0) AS predictions, sale_day + (7 - isodow(sale_day))::INT AS week_end
FROM (SELECT * FROM forecast_log
      WHERE device_name IS NOT NULL AND barcode IS NOT NULL AND predicted_units IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY model_name, device_name, barcode, target_date
                                 ORDER BY issued_at DESC, forecast_id DESC) = 1)
LEFT JOIN (SELECT device_name, barcode, sold_at::DATE AS target_date, sum(total_count) AS sold
           FROM cabinet_transactions GROUP BY ALL) USING (device_name, barcode, target_date)"""

_ERROR_METRICS = """
avg(abs(a - p)) AS mae, avg((a - p) * (a - p)) AS mse, sqrt(mse) AS rmse,
avg(abs(if(a = 0, 0.1, a::DOUBLE) - if(p = 0, 0.1, p)) / abs(if(a = 0, 0.1, a::DOUBLE))) AS mape"""

FORECASTS_WITH_ACTUALS = f"""
SELECT * EXCLUDE (week_end) FROM ({SCORED_FORECASTS}) SEMI JOIN cabinet_transactions USING (device_name, barcode)"""

FORECAST_DAILY_ERRORS = f"""
SELECT model_name, device_name, barcode, count(*) AS n_days, {_ERROR_METRICS},
       avg(((a - p) * (a - p) / if(a = 0, 1, a) <= 1.1)::INT) AS tolerance_rate
FROM (SELECT *, actuals AS a, predictions AS p FROM ({SCORED_FORECASTS})) GROUP BY model_name, device_name, barcode"""

FORECAST_WEEKLY_ERRORS = f"""
SELECT model_name, device_name, barcode, count(*) AS n_weeks, {_ERROR_METRICS},
       CASE WHEN round(mape, 9) <= 0.30 THEN 'high_confidence'
            WHEN round(mape, 9) <= 0.70 THEN 'medium_confidence' ELSE 'low_confidence' END AS confidence_label
FROM (SELECT model_name, device_name, barcode, cal_year, iso_week, sum(actuals) AS a, sum(predictions) AS p
      FROM ({SCORED_FORECASTS}) GROUP BY ALL)
GROUP BY model_name, device_name, barcode"""

CABINET_ERROR_ROLLUP = f"""
SELECT model_name, device_name, count(*) AS n_series,
       avg(mae) AS mean_mae, round(stddev_pop(mae), 9) AS std_mae,
       avg(mse) AS mean_mse, round(stddev_pop(mse), 9) AS std_mse,
       avg(rmse) AS mean_rmse, round(stddev_pop(rmse), 9) AS std_rmse,
       avg(mape) AS mean_mape, round(stddev_pop(mape), 9) AS std_mape
FROM ({FORECAST_WEEKLY_ERRORS}) GROUP BY ALL"""

MODEL_ERROR_SUMMARY = f"""
SELECT model_name, count(*) AS n_cabinets, avg(mean_mse) AS mean_agg_mse, avg(mean_mae) AS mean_agg_mae,
       avg(mean_rmse) AS mean_agg_rmse, avg(mean_mape) AS mean_agg_mape
FROM ({CABINET_ERROR_ROLLUP}) GROUP BY ALL"""

BEST_MODEL_PER_SERIES = f"""
SELECT device_name, barcode, model_name, mape, count(*) OVER (PARTITION BY device_name, barcode) AS n_models
FROM ({FORECAST_WEEKLY_ERRORS})
QUALIFY row_number() OVER (PARTITION BY device_name, barcode ORDER BY round(mape, 9), model_name) = 1"""

CABINET_WEEKLY_SURPLUS = f"""
SELECT device_name, week_end, count(*) AS n_products, sum(p) AS predicted_units, sum(a)::BIGINT AS actual_units,
       round(sum(greatest(p - a, 0)), 6) AS surplus_units, round(sum(greatest(a - p, 0)), 6) AS shortfall_units
FROM (SELECT device_name, barcode, week_end, sum(actuals) AS a, sum(predictions) AS p
      FROM ({SCORED_FORECASTS}) JOIN ({BEST_MODEL_PER_SERIES}) USING (model_name, device_name, barcode) GROUP BY ALL)
GROUP BY ALL"""

SAMPLED_PRODUCT_WEEKS = f"""
WITH scored AS ({SCORED_FORECASTS}),
drawn AS (SELECT barcode FROM scored GROUP BY barcode ORDER BY md5('0:' || barcode) LIMIT 5)
SELECT barcode, model_name, week_end, sum(actuals)::BIGINT AS actuals, sum(predictions) AS predictions
FROM scored JOIN drawn USING (barcode) GROUP BY ALL"""

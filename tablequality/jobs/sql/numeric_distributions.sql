-- Moments and quartiles of every numeric column of three tables; null and NaN
-- are ignored, and columns with fewer than two distinct values left out.
WITH orders AS (SELECT customer_id::DOUBLE AS customer_id, unit_price, discount_pct FROM order_export),
answers AS (
  SELECT response_id::DOUBLE AS response_id, age::DOUBLE AS age, household_size::DOUBLE AS household_size,
    q1, q2, q3, q4, q5, satisfaction, income
  FROM survey_responses
),
readings AS (
  SELECT reading_id::DOUBLE AS reading_id, device_id::DOUBLE AS device_id, temperature_c, humidity_pct, battery_v
  FROM sensor_readings
),
cells AS (
  SELECT 'order_export' AS table_name, * FROM (UNPIVOT orders ON * INTO NAME column_name VALUE v)
  UNION ALL SELECT 'survey_responses', * FROM (UNPIVOT answers ON * INTO NAME column_name VALUE v)
  UNION ALL SELECT 'sensor_readings', * FROM (UNPIVOT readings ON * INTO NAME column_name VALUE v)
)
SELECT table_name, column_name, avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_samp(v) AS std,
  min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM cells WHERE NOT isnan(v) GROUP BY ALL HAVING min(v) < max(v)

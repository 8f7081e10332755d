-- Distribution of sensor temperatures (null and NaN ignored); empty with
-- fewer than two distinct values.
WITH v AS (SELECT temperature_c AS v FROM sensor_readings WHERE temperature_c IS NOT NULL AND NOT isnan(temperature_c))
SELECT avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM v HAVING count(DISTINCT v) >= 2

-- Box-plot statistics of temperature, humidity and battery voltage.
SELECT 'temperature_c' AS column_name, q1, median, q3, least(coalesce(min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)), q1), q1) AS lower_whisker, greatest(coalesce(max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)), q3), q3) AS upper_whisker, count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outlier_count FROM (SELECT CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS v FROM sensor_readings) t, (SELECT quantile_cont(CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END, 0.5) AS median, quantile_cont(CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END, 0.75) AS q3 FROM sensor_readings) q WHERE v IS NOT NULL GROUP BY q1, median, q3
UNION ALL
SELECT 'humidity_pct' AS column_name, q1, median, q3, least(coalesce(min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)), q1), q1) AS lower_whisker, greatest(coalesce(max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)), q3), q3) AS upper_whisker, count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outlier_count FROM (SELECT CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS v FROM sensor_readings) t, (SELECT quantile_cont(CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END, 0.5) AS median, quantile_cont(CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END, 0.75) AS q3 FROM sensor_readings) q WHERE v IS NOT NULL GROUP BY q1, median, q3
UNION ALL
SELECT 'battery_v' AS column_name, q1, median, q3, least(coalesce(min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)), q1), q1) AS lower_whisker, greatest(coalesce(max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)), q3), q3) AS upper_whisker, count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outlier_count FROM (SELECT CASE WHEN isnan(battery_v) THEN NULL ELSE battery_v END AS v FROM sensor_readings) t, (SELECT quantile_cont(CASE WHEN isnan(battery_v) THEN NULL ELSE battery_v END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(battery_v) THEN NULL ELSE battery_v END, 0.5) AS median, quantile_cont(CASE WHEN isnan(battery_v) THEN NULL ELSE battery_v END, 0.75) AS q3 FROM sensor_readings) q WHERE v IS NOT NULL GROUP BY q1, median, q3

-- IQR outliers of every numeric sensor column (exact linear quartiles).
SELECT column_name, checked_values, outlier_count, round_even(outlier_count::DOUBLE / checked_values * 100 * 100, 0) / 100 AS outlier_percentage, round_even((100 - round_even(outlier_count::DOUBLE / checked_values * 100 * 100, 0) / 100) * 100, 0) / 100 AS valid_percentage FROM (
SELECT 'reading_id' AS column_name, count(v)::BIGINT AS checked_values, count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outlier_count FROM (SELECT CASE WHEN isnan(reading_id::DOUBLE) THEN NULL ELSE reading_id::DOUBLE END AS v FROM sensor_readings) t, (SELECT quantile_cont(CASE WHEN isnan(reading_id::DOUBLE) THEN NULL ELSE reading_id::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(reading_id::DOUBLE) THEN NULL ELSE reading_id::DOUBLE END, 0.75) AS q3 FROM sensor_readings) q WHERE v IS NOT NULL
UNION ALL
SELECT 'device_id' AS column_name, count(v)::BIGINT AS checked_values, count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outlier_count FROM (SELECT CASE WHEN isnan(device_id::DOUBLE) THEN NULL ELSE device_id::DOUBLE END AS v FROM sensor_readings) t, (SELECT quantile_cont(CASE WHEN isnan(device_id::DOUBLE) THEN NULL ELSE device_id::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(device_id::DOUBLE) THEN NULL ELSE device_id::DOUBLE END, 0.75) AS q3 FROM sensor_readings) q WHERE v IS NOT NULL
UNION ALL
SELECT 'temperature_c' AS column_name, count(v)::BIGINT AS checked_values, count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outlier_count FROM (SELECT CASE WHEN isnan(temperature_c::DOUBLE) THEN NULL ELSE temperature_c::DOUBLE END AS v FROM sensor_readings) t, (SELECT quantile_cont(CASE WHEN isnan(temperature_c::DOUBLE) THEN NULL ELSE temperature_c::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(temperature_c::DOUBLE) THEN NULL ELSE temperature_c::DOUBLE END, 0.75) AS q3 FROM sensor_readings) q WHERE v IS NOT NULL
UNION ALL
SELECT 'humidity_pct' AS column_name, count(v)::BIGINT AS checked_values, count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outlier_count FROM (SELECT CASE WHEN isnan(humidity_pct::DOUBLE) THEN NULL ELSE humidity_pct::DOUBLE END AS v FROM sensor_readings) t, (SELECT quantile_cont(CASE WHEN isnan(humidity_pct::DOUBLE) THEN NULL ELSE humidity_pct::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(humidity_pct::DOUBLE) THEN NULL ELSE humidity_pct::DOUBLE END, 0.75) AS q3 FROM sensor_readings) q WHERE v IS NOT NULL
UNION ALL
SELECT 'battery_v' AS column_name, count(v)::BIGINT AS checked_values, count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outlier_count FROM (SELECT CASE WHEN isnan(battery_v::DOUBLE) THEN NULL ELSE battery_v::DOUBLE END AS v FROM sensor_readings) t, (SELECT quantile_cont(CASE WHEN isnan(battery_v::DOUBLE) THEN NULL ELSE battery_v::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(battery_v::DOUBLE) THEN NULL ELSE battery_v::DOUBLE END, 0.75) AS q3 FROM sensor_readings) q WHERE v IS NOT NULL
)

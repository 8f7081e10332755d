-- Temperature outliers per device with exact per-device quartiles.
WITH v AS (SELECT device_id, temperature_c AS v FROM sensor_readings
           WHERE temperature_c IS NOT NULL AND NOT isnan(temperature_c)),
q AS (SELECT device_id, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY device_id),
c AS (SELECT v.device_id, count(*)::BIGINT AS checked_values,
        count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outlier_count
      FROM v JOIN q USING (device_id) GROUP BY v.device_id)
SELECT device_id, checked_values, outlier_count,
  round_even(outlier_count::DOUBLE / checked_values * 100 * 100, 0) / 100 AS outlier_percentage,
  round_even((100 - round_even(outlier_count::DOUBLE / checked_values * 100 * 100, 0) / 100) * 100, 0) / 100
    AS valid_percentage
FROM c

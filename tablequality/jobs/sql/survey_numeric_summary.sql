-- Mean, median, sample deviation and extremes per numeric survey column (null and NaN ignored).
SELECT 'response_id' AS column_name, avg(CASE WHEN isnan(response_id::DOUBLE) THEN NULL ELSE response_id::DOUBLE END) AS mean, quantile_cont(CASE WHEN isnan(response_id::DOUBLE) THEN NULL ELSE response_id::DOUBLE END, 0.5) AS median, stddev_samp(CASE WHEN isnan(response_id::DOUBLE) THEN NULL ELSE response_id::DOUBLE END) AS std, min(CASE WHEN isnan(response_id::DOUBLE) THEN NULL ELSE response_id::DOUBLE END) AS min, max(CASE WHEN isnan(response_id::DOUBLE) THEN NULL ELSE response_id::DOUBLE END) AS max FROM survey_responses
UNION ALL
SELECT 'age' AS column_name, avg(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) AS mean, quantile_cont(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END, 0.5) AS median, stddev_samp(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) AS std, min(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) AS min, max(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) AS max FROM survey_responses
UNION ALL
SELECT 'q1' AS column_name, avg(CASE WHEN isnan(q1::DOUBLE) THEN NULL ELSE q1::DOUBLE END) AS mean, quantile_cont(CASE WHEN isnan(q1::DOUBLE) THEN NULL ELSE q1::DOUBLE END, 0.5) AS median, stddev_samp(CASE WHEN isnan(q1::DOUBLE) THEN NULL ELSE q1::DOUBLE END) AS std, min(CASE WHEN isnan(q1::DOUBLE) THEN NULL ELSE q1::DOUBLE END) AS min, max(CASE WHEN isnan(q1::DOUBLE) THEN NULL ELSE q1::DOUBLE END) AS max FROM survey_responses
UNION ALL
SELECT 'q2' AS column_name, avg(CASE WHEN isnan(q2::DOUBLE) THEN NULL ELSE q2::DOUBLE END) AS mean, quantile_cont(CASE WHEN isnan(q2::DOUBLE) THEN NULL ELSE q2::DOUBLE END, 0.5) AS median, stddev_samp(CASE WHEN isnan(q2::DOUBLE) THEN NULL ELSE q2::DOUBLE END) AS std, min(CASE WHEN isnan(q2::DOUBLE) THEN NULL ELSE q2::DOUBLE END) AS min, max(CASE WHEN isnan(q2::DOUBLE) THEN NULL ELSE q2::DOUBLE END) AS max FROM survey_responses
UNION ALL
SELECT 'q3' AS column_name, avg(CASE WHEN isnan(q3::DOUBLE) THEN NULL ELSE q3::DOUBLE END) AS mean, quantile_cont(CASE WHEN isnan(q3::DOUBLE) THEN NULL ELSE q3::DOUBLE END, 0.5) AS median, stddev_samp(CASE WHEN isnan(q3::DOUBLE) THEN NULL ELSE q3::DOUBLE END) AS std, min(CASE WHEN isnan(q3::DOUBLE) THEN NULL ELSE q3::DOUBLE END) AS min, max(CASE WHEN isnan(q3::DOUBLE) THEN NULL ELSE q3::DOUBLE END) AS max FROM survey_responses
UNION ALL
SELECT 'q4' AS column_name, avg(CASE WHEN isnan(q4::DOUBLE) THEN NULL ELSE q4::DOUBLE END) AS mean, quantile_cont(CASE WHEN isnan(q4::DOUBLE) THEN NULL ELSE q4::DOUBLE END, 0.5) AS median, stddev_samp(CASE WHEN isnan(q4::DOUBLE) THEN NULL ELSE q4::DOUBLE END) AS std, min(CASE WHEN isnan(q4::DOUBLE) THEN NULL ELSE q4::DOUBLE END) AS min, max(CASE WHEN isnan(q4::DOUBLE) THEN NULL ELSE q4::DOUBLE END) AS max FROM survey_responses
UNION ALL
SELECT 'q5' AS column_name, avg(CASE WHEN isnan(q5::DOUBLE) THEN NULL ELSE q5::DOUBLE END) AS mean, quantile_cont(CASE WHEN isnan(q5::DOUBLE) THEN NULL ELSE q5::DOUBLE END, 0.5) AS median, stddev_samp(CASE WHEN isnan(q5::DOUBLE) THEN NULL ELSE q5::DOUBLE END) AS std, min(CASE WHEN isnan(q5::DOUBLE) THEN NULL ELSE q5::DOUBLE END) AS min, max(CASE WHEN isnan(q5::DOUBLE) THEN NULL ELSE q5::DOUBLE END) AS max FROM survey_responses
UNION ALL
SELECT 'satisfaction' AS column_name, avg(CASE WHEN isnan(satisfaction::DOUBLE) THEN NULL ELSE satisfaction::DOUBLE END) AS mean, quantile_cont(CASE WHEN isnan(satisfaction::DOUBLE) THEN NULL ELSE satisfaction::DOUBLE END, 0.5) AS median, stddev_samp(CASE WHEN isnan(satisfaction::DOUBLE) THEN NULL ELSE satisfaction::DOUBLE END) AS std, min(CASE WHEN isnan(satisfaction::DOUBLE) THEN NULL ELSE satisfaction::DOUBLE END) AS min, max(CASE WHEN isnan(satisfaction::DOUBLE) THEN NULL ELSE satisfaction::DOUBLE END) AS max FROM survey_responses
UNION ALL
SELECT 'income' AS column_name, avg(CASE WHEN isnan(income::DOUBLE) THEN NULL ELSE income::DOUBLE END) AS mean, quantile_cont(CASE WHEN isnan(income::DOUBLE) THEN NULL ELSE income::DOUBLE END, 0.5) AS median, stddev_samp(CASE WHEN isnan(income::DOUBLE) THEN NULL ELSE income::DOUBLE END) AS std, min(CASE WHEN isnan(income::DOUBLE) THEN NULL ELSE income::DOUBLE END) AS min, max(CASE WHEN isnan(income::DOUBLE) THEN NULL ELSE income::DOUBLE END) AS max FROM survey_responses
UNION ALL
SELECT 'household_size' AS column_name, avg(CASE WHEN isnan(household_size::DOUBLE) THEN NULL ELSE household_size::DOUBLE END) AS mean, quantile_cont(CASE WHEN isnan(household_size::DOUBLE) THEN NULL ELSE household_size::DOUBLE END, 0.5) AS median, stddev_samp(CASE WHEN isnan(household_size::DOUBLE) THEN NULL ELSE household_size::DOUBLE END) AS std, min(CASE WHEN isnan(household_size::DOUBLE) THEN NULL ELSE household_size::DOUBLE END) AS min, max(CASE WHEN isnan(household_size::DOUBLE) THEN NULL ELSE household_size::DOUBLE END) AS max FROM survey_responses

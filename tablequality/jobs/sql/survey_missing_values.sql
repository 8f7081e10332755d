-- Survey columns with null or NaN cells.
SELECT * FROM (
SELECT 'response_id' AS column_name, count_if((response_id IS NULL))::BIGINT AS missing_count, round_even(count_if((response_id IS NULL))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM survey_responses
UNION ALL
SELECT 'country' AS column_name, count_if((country IS NULL))::BIGINT AS missing_count, round_even(count_if((country IS NULL))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM survey_responses
UNION ALL
SELECT 'age' AS column_name, count_if((age IS NULL))::BIGINT AS missing_count, round_even(count_if((age IS NULL))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM survey_responses
UNION ALL
SELECT 'q1' AS column_name, count_if((q1 IS NULL OR isnan(q1)))::BIGINT AS missing_count, round_even(count_if((q1 IS NULL OR isnan(q1)))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM survey_responses
UNION ALL
SELECT 'q2' AS column_name, count_if((q2 IS NULL OR isnan(q2)))::BIGINT AS missing_count, round_even(count_if((q2 IS NULL OR isnan(q2)))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM survey_responses
UNION ALL
SELECT 'q3' AS column_name, count_if((q3 IS NULL OR isnan(q3)))::BIGINT AS missing_count, round_even(count_if((q3 IS NULL OR isnan(q3)))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM survey_responses
UNION ALL
SELECT 'q4' AS column_name, count_if((q4 IS NULL OR isnan(q4)))::BIGINT AS missing_count, round_even(count_if((q4 IS NULL OR isnan(q4)))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM survey_responses
UNION ALL
SELECT 'q5' AS column_name, count_if((q5 IS NULL OR isnan(q5)))::BIGINT AS missing_count, round_even(count_if((q5 IS NULL OR isnan(q5)))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM survey_responses
UNION ALL
SELECT 'satisfaction' AS column_name, count_if((satisfaction IS NULL OR isnan(satisfaction)))::BIGINT AS missing_count, round_even(count_if((satisfaction IS NULL OR isnan(satisfaction)))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM survey_responses
UNION ALL
SELECT 'income' AS column_name, count_if((income IS NULL OR isnan(income)))::BIGINT AS missing_count, round_even(count_if((income IS NULL OR isnan(income)))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM survey_responses
UNION ALL
SELECT 'household_size' AS column_name, count_if((household_size IS NULL))::BIGINT AS missing_count, round_even(count_if((household_size IS NULL))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM survey_responses
UNION ALL
SELECT 'answered_on' AS column_name, count_if((answered_on IS NULL))::BIGINT AS missing_count, round_even(count_if((answered_on IS NULL))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM survey_responses
UNION ALL
SELECT 'submitted_at' AS column_name, count_if((submitted_at IS NULL))::BIGINT AS missing_count, round_even(count_if((submitted_at IS NULL))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM survey_responses
UNION ALL
SELECT 'comment' AS column_name, count_if((comment IS NULL))::BIGINT AS missing_count, round_even(count_if((comment IS NULL))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM survey_responses
UNION ALL
SELECT 'consent' AS column_name, count_if((consent IS NULL))::BIGINT AS missing_count, round_even(count_if((consent IS NULL))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM survey_responses
UNION ALL
SELECT 'form_version' AS column_name, count_if((form_version IS NULL))::BIGINT AS missing_count, round_even(count_if((form_version IS NULL))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM survey_responses
UNION ALL
SELECT 'referrer' AS column_name, count_if((referrer IS NULL))::BIGINT AS missing_count, round_even(count_if((referrer IS NULL))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM survey_responses
) WHERE missing_count > 0 ORDER BY missing_count DESC, column_name

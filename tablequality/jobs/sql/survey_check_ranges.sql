-- The survey's configured range rules (bounds inclusive, used as given; a
-- missing bound leaves that side open); rules on absent columns give no row.
WITH cells AS (
  UNPIVOT (
    SELECT age::DOUBLE AS age,
      CASE WHEN isnan(q1) THEN NULL ELSE q1 END AS q1, CASE WHEN isnan(q2) THEN NULL ELSE q2 END AS q2,
      CASE WHEN isnan(q3) THEN NULL ELSE q3 END AS q3, CASE WHEN isnan(q4) THEN NULL ELSE q4 END AS q4,
      CASE WHEN isnan(q5) THEN NULL ELSE q5 END AS q5,
      CASE WHEN isnan(satisfaction) THEN NULL ELSE satisfaction END AS satisfaction,
      CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
      household_size::DOUBLE AS household_size, response_id::DOUBLE AS response_id
    FROM survey_responses
  ) ON age, q1, q2, q3, q4, q5, satisfaction, income, household_size, response_id INTO NAME column_name VALUE v
), rules AS (
  SELECT column_name, min_value, max_value FROM column_rules
  WHERE dataset = 'survey_responses' AND rule_kind = 'range'
    AND column_name IN ('age', 'q1', 'q2', 'q3', 'q4', 'q5', 'satisfaction', 'income', 'household_size', 'response_id')
), counted AS (
  SELECT r.column_name, count(c.v)::BIGINT AS checked_values, 0::BIGINT AS invalid_numeric_values,
    count_if(c.v < r.min_value OR c.v > r.max_value)::BIGINT AS out_of_range_values
  FROM rules r LEFT JOIN cells c ON c.column_name = r.column_name
  GROUP BY r.column_name
)
SELECT column_name, checked_values, invalid_numeric_values, out_of_range_values,
  coalesce(round_even((checked_values - out_of_range_values)::DOUBLE / nullif(checked_values, 0) * 100 * 100, 0) / 100,
    100.0) AS valid_percentage
FROM counted

-- The twenty most frequent values of every categorical survey column
-- (exact text, booleans as true/false, ties by value), with their rank.
WITH cells AS (
  SELECT 'country' AS column_name, country AS value FROM survey_responses WHERE country IS NOT NULL
  UNION ALL SELECT 'answered_on', answered_on FROM survey_responses WHERE answered_on IS NOT NULL
  UNION ALL SELECT 'comment', comment FROM survey_responses WHERE comment IS NOT NULL
  UNION ALL SELECT 'consent', CASE WHEN consent THEN 'true' ELSE 'false' END FROM survey_responses
    WHERE consent IS NOT NULL
  UNION ALL SELECT 'form_version', form_version FROM survey_responses WHERE form_version IS NOT NULL
  UNION ALL SELECT 'referrer', referrer FROM survey_responses WHERE referrer IS NOT NULL
), counted AS (
  SELECT column_name, value, count(*)::BIGINT AS count FROM cells GROUP BY column_name, value
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank FROM counted
)
SELECT column_name, value, count, rank::INT AS rank FROM ranked WHERE rank <= 20

-- The twenty most frequent priority values, exact text, ties by value.
SELECT priority AS value, count(*)::BIGINT AS count
FROM order_export WHERE priority IS NOT NULL
GROUP BY priority ORDER BY count DESC, value LIMIT 20

-- Rows per calendar day of the shipment time.
SELECT CAST(ship_ts AS DATE) AS day, count(*)::BIGINT AS record_count
FROM order_export WHERE ship_ts IS NOT NULL GROUP BY 1 ORDER BY 1

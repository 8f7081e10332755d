-- SQL column types sized from the order export's values.
SELECT column_name, sql_type FROM (
SELECT 0 AS pos, 'order_ref' AS column_name, CASE WHEN coalesce(max(length(order_ref)), 0) > 255 THEN 'TEXT' ELSE 'VARCHAR(255)' END AS sql_type FROM order_export
UNION ALL
SELECT 1, 'store_code', CASE WHEN coalesce(max(length(store_code)), 0) > 255 THEN 'TEXT' ELSE 'VARCHAR(255)' END FROM order_export
UNION ALL
SELECT 2, 'customer_id', CASE WHEN count(*) > 0 AND (count(customer_id) = 0 OR max(abs(customer_id::HUGEINT)) > 2147483647) THEN 'BIGINT' ELSE 'INT' END FROM order_export
UNION ALL
SELECT 3, 'customer_name', CASE WHEN coalesce(max(length(customer_name)), 0) > 255 THEN 'TEXT' ELSE 'VARCHAR(255)' END FROM order_export
UNION ALL
SELECT 4, 'email', CASE WHEN coalesce(max(length(email)), 0) > 255 THEN 'TEXT' ELSE 'VARCHAR(255)' END FROM order_export
UNION ALL
SELECT 5, 'priority', CASE WHEN coalesce(max(length(priority)), 0) > 255 THEN 'TEXT' ELSE 'VARCHAR(255)' END FROM order_export
UNION ALL
SELECT 6, 'qty_text', CASE WHEN coalesce(max(length(qty_text)), 0) > 255 THEN 'TEXT' ELSE 'VARCHAR(255)' END FROM order_export
UNION ALL
SELECT 7, 'unit_price', 'FLOAT'
UNION ALL
SELECT 8, 'discount_pct', 'FLOAT'
UNION ALL
SELECT 9, 'order_date', CASE WHEN coalesce(max(length(order_date)), 0) > 255 THEN 'TEXT' ELSE 'VARCHAR(255)' END FROM order_export
UNION ALL
SELECT 10, 'ship_ts', 'DATETIME'
UNION ALL
SELECT 11, 'is_gift', 'BOOLEAN'
UNION ALL
SELECT 12, 'note', CASE WHEN coalesce(max(length(note)), 0) > 255 THEN 'TEXT' ELSE 'VARCHAR(255)' END FROM order_export
UNION ALL
SELECT 13, 'unused_col', CASE WHEN coalesce(max(length(unused_col)), 0) > 255 THEN 'TEXT' ELSE 'VARCHAR(255)' END FROM order_export
UNION ALL
SELECT 14, 'source_file', CASE WHEN coalesce(max(length(source_file)), 0) > 255 THEN 'TEXT' ELSE 'VARCHAR(255)' END FROM order_export
UNION ALL
SELECT 15, 'loaded_at', 'DATETIME'
) ORDER BY pos

-- Missing (null, NaN or blank) cells per load day and column of the order export.
SELECT CAST(loaded_at AS DATE) AS day, 'order_ref' AS column_name, count(*)::BIGINT AS rows, count_if((order_ref IS NULL OR regexp_full_match(order_ref, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, round_even(count_if((order_ref IS NULL OR regexp_full_match(order_ref, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM order_export WHERE loaded_at IS NOT NULL GROUP BY 1
UNION ALL
SELECT CAST(loaded_at AS DATE) AS day, 'store_code' AS column_name, count(*)::BIGINT AS rows, count_if((store_code IS NULL OR regexp_full_match(store_code, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, round_even(count_if((store_code IS NULL OR regexp_full_match(store_code, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM order_export WHERE loaded_at IS NOT NULL GROUP BY 1
UNION ALL
SELECT CAST(loaded_at AS DATE) AS day, 'customer_id' AS column_name, count(*)::BIGINT AS rows, count_if((customer_id IS NULL))::BIGINT AS missing_count, round_even(count_if((customer_id IS NULL))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM order_export WHERE loaded_at IS NOT NULL GROUP BY 1
UNION ALL
SELECT CAST(loaded_at AS DATE) AS day, 'customer_name' AS column_name, count(*)::BIGINT AS rows, count_if((customer_name IS NULL OR regexp_full_match(customer_name, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, round_even(count_if((customer_name IS NULL OR regexp_full_match(customer_name, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM order_export WHERE loaded_at IS NOT NULL GROUP BY 1
UNION ALL
SELECT CAST(loaded_at AS DATE) AS day, 'email' AS column_name, count(*)::BIGINT AS rows, count_if((email IS NULL OR regexp_full_match(email, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, round_even(count_if((email IS NULL OR regexp_full_match(email, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM order_export WHERE loaded_at IS NOT NULL GROUP BY 1
UNION ALL
SELECT CAST(loaded_at AS DATE) AS day, 'priority' AS column_name, count(*)::BIGINT AS rows, count_if((priority IS NULL OR regexp_full_match(priority, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, round_even(count_if((priority IS NULL OR regexp_full_match(priority, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM order_export WHERE loaded_at IS NOT NULL GROUP BY 1
UNION ALL
SELECT CAST(loaded_at AS DATE) AS day, 'qty_text' AS column_name, count(*)::BIGINT AS rows, count_if((qty_text IS NULL OR regexp_full_match(qty_text, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, round_even(count_if((qty_text IS NULL OR regexp_full_match(qty_text, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM order_export WHERE loaded_at IS NOT NULL GROUP BY 1
UNION ALL
SELECT CAST(loaded_at AS DATE) AS day, 'unit_price' AS column_name, count(*)::BIGINT AS rows, count_if((unit_price IS NULL OR isnan(unit_price)))::BIGINT AS missing_count, round_even(count_if((unit_price IS NULL OR isnan(unit_price)))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM order_export WHERE loaded_at IS NOT NULL GROUP BY 1
UNION ALL
SELECT CAST(loaded_at AS DATE) AS day, 'discount_pct' AS column_name, count(*)::BIGINT AS rows, count_if((discount_pct IS NULL OR isnan(discount_pct)))::BIGINT AS missing_count, round_even(count_if((discount_pct IS NULL OR isnan(discount_pct)))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM order_export WHERE loaded_at IS NOT NULL GROUP BY 1
UNION ALL
SELECT CAST(loaded_at AS DATE) AS day, 'order_date' AS column_name, count(*)::BIGINT AS rows, count_if((order_date IS NULL OR regexp_full_match(order_date, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, round_even(count_if((order_date IS NULL OR regexp_full_match(order_date, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM order_export WHERE loaded_at IS NOT NULL GROUP BY 1
UNION ALL
SELECT CAST(loaded_at AS DATE) AS day, 'ship_ts' AS column_name, count(*)::BIGINT AS rows, count_if((ship_ts IS NULL))::BIGINT AS missing_count, round_even(count_if((ship_ts IS NULL))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM order_export WHERE loaded_at IS NOT NULL GROUP BY 1
UNION ALL
SELECT CAST(loaded_at AS DATE) AS day, 'is_gift' AS column_name, count(*)::BIGINT AS rows, count_if((is_gift IS NULL))::BIGINT AS missing_count, round_even(count_if((is_gift IS NULL))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM order_export WHERE loaded_at IS NOT NULL GROUP BY 1
UNION ALL
SELECT CAST(loaded_at AS DATE) AS day, 'note' AS column_name, count(*)::BIGINT AS rows, count_if((note IS NULL OR regexp_full_match(note, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, round_even(count_if((note IS NULL OR regexp_full_match(note, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM order_export WHERE loaded_at IS NOT NULL GROUP BY 1
UNION ALL
SELECT CAST(loaded_at AS DATE) AS day, 'unused_col' AS column_name, count(*)::BIGINT AS rows, count_if((unused_col IS NULL OR regexp_full_match(unused_col, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, round_even(count_if((unused_col IS NULL OR regexp_full_match(unused_col, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM order_export WHERE loaded_at IS NOT NULL GROUP BY 1
UNION ALL
SELECT CAST(loaded_at AS DATE) AS day, 'source_file' AS column_name, count(*)::BIGINT AS rows, count_if((source_file IS NULL OR regexp_full_match(source_file, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, round_even(count_if((source_file IS NULL OR regexp_full_match(source_file, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM order_export WHERE loaded_at IS NOT NULL GROUP BY 1
UNION ALL
SELECT CAST(loaded_at AS DATE) AS day, 'loaded_at' AS column_name, count(*)::BIGINT AS rows, count_if((loaded_at IS NULL))::BIGINT AS missing_count, round_even(count_if((loaded_at IS NULL))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS missing_percentage FROM order_export WHERE loaded_at IS NOT NULL GROUP BY 1

-- Non-missing and missing cells per column of the order export; null, NaN and blank strings are missing.
SELECT 'order_ref' AS column_name, (count(*) - count_if((order_ref IS NULL OR regexp_full_match(order_ref, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))))::BIGINT AS non_null_count, count_if((order_ref IS NULL OR regexp_full_match(order_ref, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, coalesce(round_even(count_if((order_ref IS NULL OR regexp_full_match(order_ref, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 'store_code' AS column_name, (count(*) - count_if((store_code IS NULL OR regexp_full_match(store_code, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))))::BIGINT AS non_null_count, count_if((store_code IS NULL OR regexp_full_match(store_code, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, coalesce(round_even(count_if((store_code IS NULL OR regexp_full_match(store_code, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 'customer_id' AS column_name, (count(*) - count_if((customer_id IS NULL)))::BIGINT AS non_null_count, count_if((customer_id IS NULL))::BIGINT AS missing_count, coalesce(round_even(count_if((customer_id IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 'customer_name' AS column_name, (count(*) - count_if((customer_name IS NULL OR regexp_full_match(customer_name, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))))::BIGINT AS non_null_count, count_if((customer_name IS NULL OR regexp_full_match(customer_name, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, coalesce(round_even(count_if((customer_name IS NULL OR regexp_full_match(customer_name, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 'email' AS column_name, (count(*) - count_if((email IS NULL OR regexp_full_match(email, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))))::BIGINT AS non_null_count, count_if((email IS NULL OR regexp_full_match(email, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, coalesce(round_even(count_if((email IS NULL OR regexp_full_match(email, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 'priority' AS column_name, (count(*) - count_if((priority IS NULL OR regexp_full_match(priority, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))))::BIGINT AS non_null_count, count_if((priority IS NULL OR regexp_full_match(priority, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, coalesce(round_even(count_if((priority IS NULL OR regexp_full_match(priority, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 'qty_text' AS column_name, (count(*) - count_if((qty_text IS NULL OR regexp_full_match(qty_text, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))))::BIGINT AS non_null_count, count_if((qty_text IS NULL OR regexp_full_match(qty_text, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, coalesce(round_even(count_if((qty_text IS NULL OR regexp_full_match(qty_text, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 'unit_price' AS column_name, (count(*) - count_if((unit_price IS NULL OR isnan(unit_price))))::BIGINT AS non_null_count, count_if((unit_price IS NULL OR isnan(unit_price)))::BIGINT AS missing_count, coalesce(round_even(count_if((unit_price IS NULL OR isnan(unit_price)))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 'discount_pct' AS column_name, (count(*) - count_if((discount_pct IS NULL OR isnan(discount_pct))))::BIGINT AS non_null_count, count_if((discount_pct IS NULL OR isnan(discount_pct)))::BIGINT AS missing_count, coalesce(round_even(count_if((discount_pct IS NULL OR isnan(discount_pct)))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 'order_date' AS column_name, (count(*) - count_if((order_date IS NULL OR regexp_full_match(order_date, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))))::BIGINT AS non_null_count, count_if((order_date IS NULL OR regexp_full_match(order_date, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, coalesce(round_even(count_if((order_date IS NULL OR regexp_full_match(order_date, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 'ship_ts' AS column_name, (count(*) - count_if((ship_ts IS NULL)))::BIGINT AS non_null_count, count_if((ship_ts IS NULL))::BIGINT AS missing_count, coalesce(round_even(count_if((ship_ts IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 'is_gift' AS column_name, (count(*) - count_if((is_gift IS NULL)))::BIGINT AS non_null_count, count_if((is_gift IS NULL))::BIGINT AS missing_count, coalesce(round_even(count_if((is_gift IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 'note' AS column_name, (count(*) - count_if((note IS NULL OR regexp_full_match(note, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))))::BIGINT AS non_null_count, count_if((note IS NULL OR regexp_full_match(note, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, coalesce(round_even(count_if((note IS NULL OR regexp_full_match(note, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 'unused_col' AS column_name, (count(*) - count_if((unused_col IS NULL OR regexp_full_match(unused_col, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))))::BIGINT AS non_null_count, count_if((unused_col IS NULL OR regexp_full_match(unused_col, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, coalesce(round_even(count_if((unused_col IS NULL OR regexp_full_match(unused_col, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 'source_file' AS column_name, (count(*) - count_if((source_file IS NULL OR regexp_full_match(source_file, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))))::BIGINT AS non_null_count, count_if((source_file IS NULL OR regexp_full_match(source_file, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::BIGINT AS missing_count, coalesce(round_even(count_if((source_file IS NULL OR regexp_full_match(source_file, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 'loaded_at' AS column_name, (count(*) - count_if((loaded_at IS NULL)))::BIGINT AS non_null_count, count_if((loaded_at IS NULL))::BIGINT AS missing_count, coalesce(round_even(count_if((loaded_at IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export

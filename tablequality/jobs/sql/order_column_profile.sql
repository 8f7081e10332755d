-- Per column of the order export: type, distinct values (null and NaN excluded), missing cells and share.
SELECT column_name, data_type, num_unique_values, missing_values, missing_percentage FROM (
SELECT 0 AS pos, 'order_ref' AS column_name, 'string' AS data_type, count(DISTINCT order_ref)::BIGINT AS num_unique_values, count_if((order_ref IS NULL))::BIGINT AS missing_values, coalesce(round_even(count_if((order_ref IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 1 AS pos, 'store_code' AS column_name, 'string' AS data_type, count(DISTINCT store_code)::BIGINT AS num_unique_values, count_if((store_code IS NULL))::BIGINT AS missing_values, coalesce(round_even(count_if((store_code IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 2 AS pos, 'customer_id' AS column_name, 'bigint' AS data_type, count(DISTINCT customer_id)::BIGINT AS num_unique_values, count_if((customer_id IS NULL))::BIGINT AS missing_values, coalesce(round_even(count_if((customer_id IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 3 AS pos, 'customer_name' AS column_name, 'string' AS data_type, count(DISTINCT customer_name)::BIGINT AS num_unique_values, count_if((customer_name IS NULL))::BIGINT AS missing_values, coalesce(round_even(count_if((customer_name IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 4 AS pos, 'email' AS column_name, 'string' AS data_type, count(DISTINCT email)::BIGINT AS num_unique_values, count_if((email IS NULL))::BIGINT AS missing_values, coalesce(round_even(count_if((email IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 5 AS pos, 'priority' AS column_name, 'string' AS data_type, count(DISTINCT priority)::BIGINT AS num_unique_values, count_if((priority IS NULL))::BIGINT AS missing_values, coalesce(round_even(count_if((priority IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 6 AS pos, 'qty_text' AS column_name, 'string' AS data_type, count(DISTINCT qty_text)::BIGINT AS num_unique_values, count_if((qty_text IS NULL))::BIGINT AS missing_values, coalesce(round_even(count_if((qty_text IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 7 AS pos, 'unit_price' AS column_name, 'double' AS data_type, count(DISTINCT CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END)::BIGINT AS num_unique_values, count_if((unit_price IS NULL OR isnan(unit_price)))::BIGINT AS missing_values, coalesce(round_even(count_if((unit_price IS NULL OR isnan(unit_price)))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 8 AS pos, 'discount_pct' AS column_name, 'double' AS data_type, count(DISTINCT CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END)::BIGINT AS num_unique_values, count_if((discount_pct IS NULL OR isnan(discount_pct)))::BIGINT AS missing_values, coalesce(round_even(count_if((discount_pct IS NULL OR isnan(discount_pct)))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 9 AS pos, 'order_date' AS column_name, 'string' AS data_type, count(DISTINCT order_date)::BIGINT AS num_unique_values, count_if((order_date IS NULL))::BIGINT AS missing_values, coalesce(round_even(count_if((order_date IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 10 AS pos, 'ship_ts' AS column_name, 'timestamp_ntz' AS data_type, count(DISTINCT ship_ts)::BIGINT AS num_unique_values, count_if((ship_ts IS NULL))::BIGINT AS missing_values, coalesce(round_even(count_if((ship_ts IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 11 AS pos, 'is_gift' AS column_name, 'boolean' AS data_type, count(DISTINCT is_gift)::BIGINT AS num_unique_values, count_if((is_gift IS NULL))::BIGINT AS missing_values, coalesce(round_even(count_if((is_gift IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 12 AS pos, 'note' AS column_name, 'string' AS data_type, count(DISTINCT note)::BIGINT AS num_unique_values, count_if((note IS NULL))::BIGINT AS missing_values, coalesce(round_even(count_if((note IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 13 AS pos, 'unused_col' AS column_name, 'string' AS data_type, count(DISTINCT unused_col)::BIGINT AS num_unique_values, count_if((unused_col IS NULL))::BIGINT AS missing_values, coalesce(round_even(count_if((unused_col IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 14 AS pos, 'source_file' AS column_name, 'string' AS data_type, count(DISTINCT source_file)::BIGINT AS num_unique_values, count_if((source_file IS NULL))::BIGINT AS missing_values, coalesce(round_even(count_if((source_file IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
UNION ALL
SELECT 15 AS pos, 'loaded_at' AS column_name, 'timestamp_ntz' AS data_type, count(DISTINCT loaded_at)::BIGINT AS num_unique_values, count_if((loaded_at IS NULL))::BIGINT AS missing_values, coalesce(round_even(count_if((loaded_at IS NULL))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100, 0.0) AS missing_percentage FROM order_export
) ORDER BY pos

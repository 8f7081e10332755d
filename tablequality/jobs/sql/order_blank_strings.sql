-- Blank (empty or whitespace-only) strings per text column of the order export.
SELECT * FROM (
SELECT 'order_ref' AS column_name, count_if(coalesce(regexp_full_match(order_ref, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::BIGINT AS empty_string_count, round_even(count_if(coalesce(regexp_full_match(order_ref, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS empty_string_percentage FROM order_export
UNION ALL
SELECT 'store_code' AS column_name, count_if(coalesce(regexp_full_match(store_code, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::BIGINT AS empty_string_count, round_even(count_if(coalesce(regexp_full_match(store_code, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS empty_string_percentage FROM order_export
UNION ALL
SELECT 'customer_name' AS column_name, count_if(coalesce(regexp_full_match(customer_name, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::BIGINT AS empty_string_count, round_even(count_if(coalesce(regexp_full_match(customer_name, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS empty_string_percentage FROM order_export
UNION ALL
SELECT 'email' AS column_name, count_if(coalesce(regexp_full_match(email, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::BIGINT AS empty_string_count, round_even(count_if(coalesce(regexp_full_match(email, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS empty_string_percentage FROM order_export
UNION ALL
SELECT 'priority' AS column_name, count_if(coalesce(regexp_full_match(priority, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::BIGINT AS empty_string_count, round_even(count_if(coalesce(regexp_full_match(priority, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS empty_string_percentage FROM order_export
UNION ALL
SELECT 'qty_text' AS column_name, count_if(coalesce(regexp_full_match(qty_text, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::BIGINT AS empty_string_count, round_even(count_if(coalesce(regexp_full_match(qty_text, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS empty_string_percentage FROM order_export
UNION ALL
SELECT 'order_date' AS column_name, count_if(coalesce(regexp_full_match(order_date, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::BIGINT AS empty_string_count, round_even(count_if(coalesce(regexp_full_match(order_date, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS empty_string_percentage FROM order_export
UNION ALL
SELECT 'note' AS column_name, count_if(coalesce(regexp_full_match(note, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::BIGINT AS empty_string_count, round_even(count_if(coalesce(regexp_full_match(note, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS empty_string_percentage FROM order_export
UNION ALL
SELECT 'unused_col' AS column_name, count_if(coalesce(regexp_full_match(unused_col, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::BIGINT AS empty_string_count, round_even(count_if(coalesce(regexp_full_match(unused_col, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS empty_string_percentage FROM order_export
UNION ALL
SELECT 'source_file' AS column_name, count_if(coalesce(regexp_full_match(source_file, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::BIGINT AS empty_string_count, round_even(count_if(coalesce(regexp_full_match(source_file, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false))::DOUBLE / count(*) * 100 * 100, 0) / 100 AS empty_string_percentage FROM order_export
) WHERE empty_string_count > 0

-- Completeness per store code as stored.
SELECT store_code, count(*)::BIGINT AS num_rows,
  sum((order_ref IS NULL)::INT + (store_code IS NULL)::INT + (customer_id IS NULL)::INT
    + (customer_name IS NULL)::INT + (email IS NULL)::INT + (priority IS NULL)::INT + (qty_text IS NULL)::INT
    + (unit_price IS NULL OR isnan(unit_price))::INT + (discount_pct IS NULL OR isnan(discount_pct))::INT
    + (order_date IS NULL)::INT + (ship_ts IS NULL)::INT + (is_gift IS NULL)::INT + (note IS NULL)::INT
    + (unused_col IS NULL)::INT + (source_file IS NULL)::INT + (loaded_at IS NULL)::INT)::BIGINT AS missing_cells,
  sum(coalesce(regexp_full_match(order_ref, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
    + coalesce(regexp_full_match(store_code, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
    + coalesce(regexp_full_match(customer_name, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
    + coalesce(regexp_full_match(email, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
    + coalesce(regexp_full_match(priority, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
    + coalesce(regexp_full_match(qty_text, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
    + coalesce(regexp_full_match(order_date, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
    + coalesce(regexp_full_match(note, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
    + coalesce(regexp_full_match(unused_col, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
    + coalesce(regexp_full_match(source_file, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT)::BIGINT AS blank_cells,
  round_even((count(*) * 16 - missing_cells - blank_cells)::DOUBLE / (count(*) * 16) * 100 * 100, 0) / 100
    AS completeness_score
FROM order_export WHERE store_code IS NOT NULL GROUP BY store_code

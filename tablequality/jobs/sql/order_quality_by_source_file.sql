-- Completeness and uniqueness of the order export per source file.
WITH base AS (
  SELECT source_file,
    (order_ref IS NULL)::INT + (store_code IS NULL)::INT + (customer_id IS NULL)::INT
      + (customer_name IS NULL)::INT + (email IS NULL)::INT + (priority IS NULL)::INT + (qty_text IS NULL)::INT
      + (unit_price IS NULL OR isnan(unit_price))::INT + (discount_pct IS NULL OR isnan(discount_pct))::INT
      + (order_date IS NULL)::INT + (ship_ts IS NULL)::INT + (is_gift IS NULL)::INT + (note IS NULL)::INT
      + (unused_col IS NULL)::INT + (source_file IS NULL)::INT + (loaded_at IS NULL)::INT AS miss,
    coalesce(regexp_full_match(order_ref, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
      + coalesce(regexp_full_match(store_code, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
      + coalesce(regexp_full_match(customer_name, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
      + coalesce(regexp_full_match(email, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
      + coalesce(regexp_full_match(priority, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
      + coalesce(regexp_full_match(qty_text, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
      + coalesce(regexp_full_match(order_date, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
      + coalesce(regexp_full_match(note, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
      + coalesce(regexp_full_match(unused_col, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT
      + coalesce(regexp_full_match(source_file, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'), false)::INT AS blank
  FROM order_export WHERE source_file IS NOT NULL
), totals AS (
  SELECT source_file, count(*) AS num_rows, sum(miss) AS missing_cells, sum(blank) AS blank_cells
  FROM base GROUP BY source_file
), distinct_rows AS (
  SELECT source_file, count(*) AS distinct_rows FROM (
    SELECT DISTINCT order_ref, store_code, customer_id, customer_name, email, priority, qty_text,
      CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
      CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS discount_pct,
      order_date, ship_ts, is_gift, note, unused_col, source_file, loaded_at
    FROM order_export WHERE source_file IS NOT NULL
  ) GROUP BY source_file
)
SELECT t.source_file, t.num_rows::BIGINT AS num_rows, t.missing_cells::BIGINT AS missing_cells,
  t.blank_cells::BIGINT AS blank_cells, (t.num_rows - d.distinct_rows)::BIGINT AS duplicate_rows,
  round_even((t.num_rows * 16 - t.missing_cells - t.blank_cells)::DOUBLE / (t.num_rows * 16) * 100 * 100, 0) / 100
    AS completeness_score,
  round_even(d.distinct_rows::DOUBLE / t.num_rows * 100 * 100, 0) / 100 AS uniqueness_score
FROM totals t JOIN distinct_rows d USING (source_file)

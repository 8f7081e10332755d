-- Missing (null, NaN or blank) cells per column of the order export before and after default structural cleaning.
WITH cleaned AS (
  WITH d AS (
    SELECT DISTINCT order_ref, store_code, customer_id, customer_name, email, priority, qty_text,
      CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
      CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS discount_pct,
      order_date, ship_ts, is_gift, note, unused_col, source_file, loaded_at
    FROM order_export
  ), e AS (
    SELECT * FROM d
    WHERE NOT (order_ref IS NULL AND store_code IS NULL AND customer_id IS NULL AND customer_name IS NULL
      AND email IS NULL AND priority IS NULL AND qty_text IS NULL AND unit_price IS NULL AND discount_pct IS NULL
      AND order_date IS NULL AND ship_ts IS NULL AND is_gift IS NULL AND note IS NULL AND unused_col IS NULL
      AND source_file IS NULL AND loaded_at IS NULL)
  )
  SELECT nullif(regexp_replace(order_ref, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS order_ref, nullif(regexp_replace(store_code, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS store_code, customer_id, nullif(regexp_replace(customer_name, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS customer_name, nullif(regexp_replace(email, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS email,
    nullif(regexp_replace(priority, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS priority, nullif(regexp_replace(qty_text, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS qty_text, unit_price, discount_pct, nullif(regexp_replace(order_date, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS order_date, ship_ts, is_gift,
    nullif(regexp_replace(note, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS note, nullif(regexp_replace(unused_col, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS unused_col, nullif(regexp_replace(source_file, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS source_file, loaded_at
  FROM e
),
before AS (
  SELECT 0 AS pos, 'order_ref' AS column_name, count(*) AS rows_, count_if((order_ref IS NULL OR regexp_full_match(order_ref, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM order_export
  UNION ALL
  SELECT 1 AS pos, 'store_code' AS column_name, count(*) AS rows_, count_if((store_code IS NULL OR regexp_full_match(store_code, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM order_export
  UNION ALL
  SELECT 2 AS pos, 'customer_id' AS column_name, count(*) AS rows_, count_if((customer_id IS NULL)) AS missing FROM order_export
  UNION ALL
  SELECT 3 AS pos, 'customer_name' AS column_name, count(*) AS rows_, count_if((customer_name IS NULL OR regexp_full_match(customer_name, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM order_export
  UNION ALL
  SELECT 4 AS pos, 'email' AS column_name, count(*) AS rows_, count_if((email IS NULL OR regexp_full_match(email, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM order_export
  UNION ALL
  SELECT 5 AS pos, 'priority' AS column_name, count(*) AS rows_, count_if((priority IS NULL OR regexp_full_match(priority, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM order_export
  UNION ALL
  SELECT 6 AS pos, 'qty_text' AS column_name, count(*) AS rows_, count_if((qty_text IS NULL OR regexp_full_match(qty_text, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM order_export
  UNION ALL
  SELECT 7 AS pos, 'unit_price' AS column_name, count(*) AS rows_, count_if((unit_price IS NULL OR isnan(unit_price))) AS missing FROM order_export
  UNION ALL
  SELECT 8 AS pos, 'discount_pct' AS column_name, count(*) AS rows_, count_if((discount_pct IS NULL OR isnan(discount_pct))) AS missing FROM order_export
  UNION ALL
  SELECT 9 AS pos, 'order_date' AS column_name, count(*) AS rows_, count_if((order_date IS NULL OR regexp_full_match(order_date, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM order_export
  UNION ALL
  SELECT 10 AS pos, 'ship_ts' AS column_name, count(*) AS rows_, count_if((ship_ts IS NULL)) AS missing FROM order_export
  UNION ALL
  SELECT 11 AS pos, 'is_gift' AS column_name, count(*) AS rows_, count_if((is_gift IS NULL)) AS missing FROM order_export
  UNION ALL
  SELECT 12 AS pos, 'note' AS column_name, count(*) AS rows_, count_if((note IS NULL OR regexp_full_match(note, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM order_export
  UNION ALL
  SELECT 13 AS pos, 'unused_col' AS column_name, count(*) AS rows_, count_if((unused_col IS NULL OR regexp_full_match(unused_col, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM order_export
  UNION ALL
  SELECT 14 AS pos, 'source_file' AS column_name, count(*) AS rows_, count_if((source_file IS NULL OR regexp_full_match(source_file, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM order_export
  UNION ALL
  SELECT 15 AS pos, 'loaded_at' AS column_name, count(*) AS rows_, count_if((loaded_at IS NULL)) AS missing FROM order_export
),
after AS (
  SELECT 0 AS pos, count(*) AS rows_, count_if((order_ref IS NULL OR regexp_full_match(order_ref, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM cleaned
  UNION ALL
  SELECT 1 AS pos, count(*) AS rows_, count_if((store_code IS NULL OR regexp_full_match(store_code, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM cleaned
  UNION ALL
  SELECT 2 AS pos, count(*) AS rows_, count_if((customer_id IS NULL)) AS missing FROM cleaned
  UNION ALL
  SELECT 3 AS pos, count(*) AS rows_, count_if((customer_name IS NULL OR regexp_full_match(customer_name, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM cleaned
  UNION ALL
  SELECT 4 AS pos, count(*) AS rows_, count_if((email IS NULL OR regexp_full_match(email, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM cleaned
  UNION ALL
  SELECT 5 AS pos, count(*) AS rows_, count_if((priority IS NULL OR regexp_full_match(priority, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM cleaned
  UNION ALL
  SELECT 6 AS pos, count(*) AS rows_, count_if((qty_text IS NULL OR regexp_full_match(qty_text, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM cleaned
  UNION ALL
  SELECT 7 AS pos, count(*) AS rows_, count_if((unit_price IS NULL OR isnan(unit_price))) AS missing FROM cleaned
  UNION ALL
  SELECT 8 AS pos, count(*) AS rows_, count_if((discount_pct IS NULL OR isnan(discount_pct))) AS missing FROM cleaned
  UNION ALL
  SELECT 9 AS pos, count(*) AS rows_, count_if((order_date IS NULL OR regexp_full_match(order_date, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM cleaned
  UNION ALL
  SELECT 10 AS pos, count(*) AS rows_, count_if((ship_ts IS NULL)) AS missing FROM cleaned
  UNION ALL
  SELECT 11 AS pos, count(*) AS rows_, count_if((is_gift IS NULL)) AS missing FROM cleaned
  UNION ALL
  SELECT 12 AS pos, count(*) AS rows_, count_if((note IS NULL OR regexp_full_match(note, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM cleaned
  UNION ALL
  SELECT 13 AS pos, count(*) AS rows_, count_if((unused_col IS NULL OR regexp_full_match(unused_col, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM cleaned
  UNION ALL
  SELECT 14 AS pos, count(*) AS rows_, count_if((source_file IS NULL OR regexp_full_match(source_file, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))) AS missing FROM cleaned
  UNION ALL
  SELECT 15 AS pos, count(*) AS rows_, count_if((loaded_at IS NULL)) AS missing FROM cleaned
)
SELECT b.column_name, b.rows_::BIGINT AS rows_before, a.rows_::BIGINT AS rows_after, b.missing::BIGINT AS missing_before,
  a.missing::BIGINT AS missing_after,
  coalesce(round_even(b.missing::DOUBLE / nullif(b.rows_, 0) * 100 * 100, 0) / 100, 0.0) AS missing_pct_before,
  coalesce(round_even(a.missing::DOUBLE / nullif(a.rows_, 0) * 100 * 100, 0) / 100, 0.0) AS missing_pct_after
FROM before b JOIN after a USING (pos)

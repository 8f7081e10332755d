-- Rows of the order export repeating an earlier identical row (NaN as null).
WITH d AS (
  SELECT DISTINCT order_ref, store_code, customer_id, customer_name, email, priority, qty_text,
    CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
    CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS discount_pct,
    order_date, ship_ts, is_gift, note, unused_col, source_file, loaded_at
  FROM order_export
), n AS (SELECT (SELECT count(*) FROM order_export) AS rows_, (SELECT count(*) FROM d) AS distinct_)
SELECT (rows_ - distinct_)::BIGINT AS duplicate_count,
  coalesce(round_even((rows_ - distinct_)::DOUBLE / nullif(rows_, 0) * 100 * 100, 0) / 100, 0.0)
    AS duplicate_percentage
FROM n

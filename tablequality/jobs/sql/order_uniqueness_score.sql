-- Uniqueness of the order export: distinct rows (NaN as null, null equal
-- to null) as a rounded percentage of rows.
WITH d AS (
  SELECT DISTINCT order_ref, store_code, customer_id, customer_name, email, priority, qty_text,
    CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
    CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS discount_pct,
    order_date, ship_ts, is_gift, note, unused_col, source_file, loaded_at
  FROM order_export
)
SELECT coalesce(round_even((SELECT count(*) FROM d)::DOUBLE / nullif((SELECT count(*) FROM order_export), 0)
  * 100 * 100, 0) / 100, 0.0) AS uniqueness_score

-- Order export rows holding at least one value (NaN counts as no value).
SELECT * FROM order_export
WHERE NOT (order_ref IS NULL AND store_code IS NULL AND customer_id IS NULL AND customer_name IS NULL
  AND email IS NULL AND priority IS NULL AND qty_text IS NULL AND (unit_price IS NULL OR isnan(unit_price))
  AND (discount_pct IS NULL OR isnan(discount_pct)) AND order_date IS NULL AND ship_ts IS NULL
  AND is_gift IS NULL AND note IS NULL AND unused_col IS NULL AND source_file IS NULL AND loaded_at IS NULL)

SELECT order_id, item_seq, count(DISTINCT src_file)::BIGINT AS files, count(DISTINCT ROW(dt, order_ts, customer_id, order_id, item_seq, product_id, quantity, unit_price_currency, unit_price, discount_pct, tax_amount, channel, coupon_code))::BIGINT AS versions,
  CASE WHEN count(DISTINCT ROW(dt, order_ts, customer_id, order_id, item_seq, product_id, quantity, unit_price_currency, unit_price, discount_pct, tax_amount, channel, coupon_code)) = 1 THEN 'resend' ELSE 'correction' END AS kind,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM raw_order_items GROUP BY 1, 2 HAVING count(DISTINCT src_file) >= 2

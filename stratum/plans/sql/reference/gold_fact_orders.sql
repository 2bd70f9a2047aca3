SELECT order_id, currency, min(customer_id) AS customer_id, min(channel) AS channel, min(coupon_code) AS coupon_code,
  min(order_date) AS order_date, min(order_ts) AS order_ts, count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units,
  count(DISTINCT product_id)::BIGINT AS distinct_products, sum(gross_amount)::DECIMAL(28,2) AS gross_amount,
  sum(discount_amount)::DECIMAL(28,2) AS discount_amount, sum(tax_amount)::DECIMAL(28,2) AS tax_amount,
  sum(total_amount)::DECIMAL(28,2) AS total_amount
FROM fact_order_items GROUP BY order_id, currency

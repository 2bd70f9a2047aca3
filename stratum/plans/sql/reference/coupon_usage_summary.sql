SELECT coupon_code, currency, count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS lines,
  sum(gross_amount)::DECIMAL(28,2) AS gross_amount, sum(discount_amount)::DECIMAL(28,2) AS discount_amount,
  sum(total_amount)::DECIMAL(28,2) AS total_amount,
  CASE WHEN sum(gross_amount) <> 0 THEN sum(discount_amount)::DOUBLE / sum(gross_amount)::DOUBLE END AS discount_rate
FROM fact_order_items GROUP BY 1, 2

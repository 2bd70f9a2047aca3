SELECT category_code, currency, count(*)::BIGINT AS lines, count(*) FILTER (WHERE discount_pct > 0)::BIGINT AS discounted_lines,
  sum(gross_amount)::DECIMAL(28,2) AS gross_amount, sum(discount_amount)::DECIMAL(28,2) AS discount_amount,
  CASE WHEN sum(gross_amount) <> 0 THEN sum(discount_amount)::DOUBLE / sum(gross_amount)::DOUBLE END AS discount_rate,
  max(discount_pct) AS max_discount_pct
FROM fact_order_items GROUP BY 1, 2

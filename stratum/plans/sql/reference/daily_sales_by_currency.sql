SELECT order_date, currency, count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS lines,
  sum(quantity)::BIGINT AS units, sum(gross_amount)::DECIMAL(28,2) AS gross_amount, sum(discount_amount)::DECIMAL(28,2) AS discount_amount, sum(tax_amount)::DECIMAL(28,2) AS tax_amount, sum(total_amount)::DECIMAL(28,2) AS total_amount
FROM fact_order_items GROUP BY 1, 2

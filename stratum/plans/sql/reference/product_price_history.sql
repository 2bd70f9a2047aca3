SELECT product_id, currency, unit_price, first_date, last_date, lines, units,
  row_number() OVER (PARTITION BY product_id, currency ORDER BY first_date, unit_price)::INTEGER AS price_rank FROM (
  SELECT product_id, currency, unit_price, min(order_date) AS first_date, max(order_date) AS last_date,
         count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units FROM slv_lines GROUP BY 1, 2, 3)

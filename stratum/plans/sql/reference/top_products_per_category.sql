SELECT category_code, currency, rank, product_id, total_amount, units, orders FROM (
  SELECT category_code, currency, product_id, sum(total_amount)::DECIMAL(28,2) AS total_amount, sum(quantity)::BIGINT AS units,
         count(DISTINCT order_id)::BIGINT AS orders,
         row_number() OVER (PARTITION BY category_code, currency ORDER BY sum(total_amount) DESC, product_id)::INTEGER AS rank
  FROM fact_order_items GROUP BY 1, 2, 3) WHERE rank <= 10

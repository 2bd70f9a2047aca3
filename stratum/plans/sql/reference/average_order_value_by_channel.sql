SELECT channel, currency, count(DISTINCT order_id)::BIGINT AS orders, sum(total_amount)::DECIMAL(28,2) AS revenue,
  sum(total_amount)::DOUBLE / count(DISTINCT order_id) AS aov FROM fact_order_items GROUP BY 1, 2

SELECT coalesce(c.country_code, 'Unknown') AS country_code, CASE WHEN c.customer_id IS NULL THEN 'Unknown' ELSE c.state END AS state,
  f.currency, count(DISTINCT f.customer_id)::BIGINT AS customers, count(DISTINCT f.order_id)::BIGINT AS orders,
  count(*)::BIGINT AS lines, sum(f.total_amount)::DECIMAL(28,2) AS total_amount
FROM fact_order_items f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY 1, 2, 3

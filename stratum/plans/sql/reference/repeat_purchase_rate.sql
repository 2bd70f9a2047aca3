SELECT coalesce(d.country_code, 'Unknown') AS country_code, count(*)::BIGINT AS buyers,
  count(*) FILTER (WHERE o.orders >= 2)::BIGINT AS repeat_buyers, (count(*) FILTER (WHERE o.orders >= 2))::DOUBLE / count(*) AS repeat_rate
FROM (SELECT customer_id, count(DISTINCT order_id) AS orders FROM slv_lines GROUP BY 1) o
LEFT JOIN dim_customer d ON d.customer_id = o.customer_id GROUP BY 1

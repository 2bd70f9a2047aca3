SELECT country_code, currency, lines, orders, customers, lines::DOUBLE / sum(lines) OVER (PARTITION BY country_code) AS line_share FROM (
  SELECT coalesce(d.country_code, 'Unknown') AS country_code, l.currency, count(*)::BIGINT AS lines,
         count(DISTINCT l.order_id)::BIGINT AS orders, count(DISTINCT l.customer_id)::BIGINT AS customers
  FROM slv_lines l LEFT JOIN dim_customer d ON d.customer_id = l.customer_id GROUP BY 1, 2)

SELECT customer_id, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts, min(order_date) AS first_order_date,
  max(order_date) AS last_order_date, count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS lines,
  count(DISTINCT product_id)::BIGINT AS distinct_products FROM slv_lines GROUP BY 1

SELECT customer_id, count(*)::BIGINT AS order_days, min(gap)::INTEGER AS min_gap_days, max(gap)::INTEGER AS max_gap_days,
  (max(order_date) - min(order_date))::DOUBLE / (count(*) - 1) AS avg_gap_days
FROM (SELECT customer_id, order_date, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
      FROM (SELECT DISTINCT customer_id, order_date FROM slv_lines))
GROUP BY 1 HAVING count(*) >= 2

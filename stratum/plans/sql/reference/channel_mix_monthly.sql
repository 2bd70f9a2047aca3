SELECT date_trunc('month', l.order_date)::DATE AS month, l.channel, count(DISTINCT l.order_id)::BIGINT AS orders,
  count(*)::BIGINT AS lines, count(DISTINCT l.order_id)::DOUBLE / max(m.n) AS order_share
FROM slv_lines l JOIN (SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT order_id) AS n FROM slv_lines GROUP BY 1) m
  ON m.month = date_trunc('month', l.order_date)::DATE GROUP BY 1, 2

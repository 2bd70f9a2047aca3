SELECT channel, count(*)::BIGINT AS orders, sum(lines)::DOUBLE / count(*) AS avg_lines, max(lines)::BIGINT AS max_lines,
  sum(units)::DOUBLE / count(*) AS avg_units, count(*) FILTER (WHERE lines = 1)::BIGINT AS single_line_orders
FROM (SELECT order_id, min(channel) AS channel, count(*) AS lines, sum(quantity) AS units FROM slv_lines GROUP BY 1) GROUP BY 1

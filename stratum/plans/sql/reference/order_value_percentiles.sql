SELECT currency, count(*)::BIGINT AS orders,
  max(v) FILTER (WHERE rn = ceil(50 * n / 100.0)) AS p50, max(v) FILTER (WHERE rn = ceil(90 * n / 100.0)) AS p90,
  max(v) FILTER (WHERE rn = ceil(99 * n / 100.0)) AS p99, max(v) AS max_value
FROM (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY v) AS rn, count(*) OVER (PARTITION BY currency) AS n FROM (SELECT order_id, currency, sum(total_amount)::DECIMAL(28,2) AS v FROM fact_order_items GROUP BY 1, 2))
GROUP BY 1

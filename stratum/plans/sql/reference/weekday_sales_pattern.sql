SELECT g.currency, g.day_name, coalesce(cd.n, 0)::BIGINT AS calendar_days, coalesce(s.orders, 0)::BIGINT AS orders,
  coalesce(s.total_amount, 0)::DECIMAL(28,2) AS total_amount,
  CASE WHEN coalesce(cd.n, 0) <> 0 THEN coalesce(s.total_amount, 0)::DOUBLE / cd.n END AS avg_total_per_day
FROM (SELECT c.currency, x.day_name FROM (SELECT DISTINCT currency FROM fact_order_items) c,
      (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'), ('Friday'), ('Saturday'), ('Sunday')) x(day_name)) g
LEFT JOIN (SELECT day_name, count(*) AS n FROM dim_date GROUP BY 1) cd ON cd.day_name = g.day_name
LEFT JOIN (SELECT d.day_name, f.currency, count(DISTINCT f.order_id) AS orders, sum(f.total_amount) AS total_amount
           FROM fact_order_items f JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1, 2) s
  ON s.day_name = g.day_name AND s.currency = g.currency

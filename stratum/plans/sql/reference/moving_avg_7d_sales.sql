WITH grid AS (SELECT c.currency, d.date FROM (SELECT DISTINCT currency FROM fact_order_items) c, slv_date d),
daily AS (SELECT currency, order_date, sum(total_amount) AS t FROM fact_order_items GROUP BY 1, 2),
days AS (SELECT g.currency, g.date, coalesce(x.t, 0)::DECIMAL(28,2) AS day_total FROM grid g
         LEFT JOIN daily x ON x.currency = g.currency AND x.order_date = g.date)
SELECT a.currency, a.date, a.day_total,
  (SELECT sum(b.day_total) FROM days b WHERE b.currency = a.currency AND b.date BETWEEN a.date - 6 AND a.date)::DECIMAL(28,2) AS total_7d,
  (SELECT sum(b.day_total) FROM days b WHERE b.currency = a.currency AND b.date BETWEEN a.date - 6 AND a.date)::DOUBLE / 7 AS avg_7d
FROM days a

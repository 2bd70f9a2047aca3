WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m FROM slv_lines
             WHERE order_date IN (SELECT date FROM slv_date)),
c AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
grid AS (SELECT s.cohort_month, s.cohort_size, g.k AS months_since FROM sizes s,
         LATERAL range(0, date_diff('month', s.cohort_month, (SELECT max(m) FROM a)) + 1) g(k)),
act AS (SELECT c.cohort_month, date_diff('month', c.cohort_month, a.m) AS months_since, count(*) AS active
        FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_month, g.months_since::INTEGER AS months_since, g.cohort_size::BIGINT AS cohort_size,
  coalesce(act.active, 0)::BIGINT AS active, coalesce(act.active, 0)::DOUBLE / g.cohort_size AS retention
FROM grid g LEFT JOIN act ON act.cohort_month = g.cohort_month AND act.months_since = g.months_since

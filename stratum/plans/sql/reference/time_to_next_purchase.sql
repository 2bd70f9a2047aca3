WITH days AS (SELECT DISTINCT customer_id, order_date FROM slv_lines WHERE order_date IN (SELECT date FROM slv_date)),
waits AS (
  SELECT CASE WHEN row_number() OVER w = 1 THEN 'first' ELSE 'later' END AS purchase,
    datediff('day', order_date, coalesce(lead(order_date) OVER w, (SELECT max(order_date) FROM days))) AS days, lead(order_date) OVER w IS NOT NULL AS ended
  FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)),
steps AS (
  SELECT e.purchase, e.days, count(*) AS at_risk, count(*) FILTER (w.ended AND w.days = e.days) AS returned
  FROM (SELECT DISTINCT purchase, days FROM waits WHERE ended) e JOIN waits w ON w.purchase = e.purchase AND w.days >= e.days GROUP BY ALL)
SELECT purchase, days::INTEGER AS days, at_risk, returned,
  1 - (SELECT product(1 - s.returned / s.at_risk) FROM steps s WHERE s.purchase = steps.purchase AND s.days <= steps.days) AS returned_share
FROM steps

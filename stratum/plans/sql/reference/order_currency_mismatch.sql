WITH lc AS (
  SELECT l.*, coalesce(d.country_code, 'Unknown') AS country_code
  FROM slv_lines l LEFT JOIN dim_customer d ON d.customer_id = l.customer_id),
usual AS (
  SELECT country_code, currency AS usual_currency FROM (
    SELECT country_code, currency, row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, currency) AS rn
    FROM lc GROUP BY country_code, currency) WHERE rn = 1)
SELECT o.order_id, o.customer_id, o.country_code, o.currency, u.usual_currency, o.lines
FROM (SELECT order_id, customer_id, currency, country_code, count(*)::BIGINT AS lines
      FROM lc GROUP BY order_id, customer_id, currency, country_code) o
JOIN usual u ON u.country_code = o.country_code
WHERE o.currency <> u.usual_currency

SELECT a.category_code, a.currency, a.order_year, a.order_month, a.total_amount,
  coalesce(b.total_amount, 0)::DECIMAL(28,2) AS prior_year_total,
  CASE WHEN coalesce(b.total_amount, 0) <> 0 THEN (a.total_amount - b.total_amount)::DOUBLE / b.total_amount::DOUBLE END AS yoy_growth
FROM (SELECT category_code, currency, year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
             sum(total_amount)::DECIMAL(28,2) AS total_amount FROM fact_order_items GROUP BY 1, 2, 3, 4) a
LEFT JOIN (SELECT category_code, currency, year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
             sum(total_amount)::DECIMAL(28,2) AS total_amount FROM fact_order_items GROUP BY 1, 2, 3, 4) b
  ON a.category_code IS NOT DISTINCT FROM b.category_code AND a.currency = b.currency
 AND b.order_year = a.order_year - 1 AND b.order_month = a.order_month

WITH w AS (
  SELECT f.category_code, f.currency, d.iso_year, d.week_of_year, d.date - (isodow(d.date) - 1)::INTEGER AS monday,
         sum(f.total_amount)::DECIMAL(28,2) AS total_amount
  FROM fact_order_items f JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1, 2, 3, 4, 5)
SELECT a.category_code, a.currency, a.iso_year, a.week_of_year, a.total_amount,
  coalesce(b.total_amount, 0)::DECIMAL(28,2) AS prev_total,
  CASE WHEN coalesce(b.total_amount, 0) <> 0 THEN (a.total_amount - b.total_amount)::DOUBLE / b.total_amount::DOUBLE END AS growth
FROM w a LEFT JOIN w b ON a.category_code IS NOT DISTINCT FROM b.category_code AND a.currency = b.currency
  AND b.monday = a.monday - 7

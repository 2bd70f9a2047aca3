SELECT year(f.order_date)::INTEGER AS order_year, month(f.order_date)::INTEGER AS order_month, f.category_code, f.currency,
  max(c.category_name) AS category_name, count(*)::BIGINT AS lines, sum(f.quantity)::BIGINT AS units,
  sum(f.total_amount)::DECIMAL(28,2) AS total_amount, count(DISTINCT f.customer_id)::BIGINT AS customers
FROM fact_order_items f LEFT JOIN slv_category c ON f.category_code = c.category_code GROUP BY 1, 2, 3, 4

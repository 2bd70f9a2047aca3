SELECT year(f.order_date)::INTEGER AS order_year, f.category_code, max(c.category_name) AS category_name, f.currency,
  count(*)::BIGINT AS lines, sum(f.quantity)::BIGINT AS units, sum(f.gross_amount)::DECIMAL(28,2) AS gross_amount,
  sum(f.discount_amount)::DECIMAL(28,2) AS discount_amount, sum(f.tax_amount)::DECIMAL(28,2) AS tax_amount,
  sum(f.total_amount)::DECIMAL(28,2) AS total_amount
FROM fact_order_items f LEFT JOIN slv_category c ON f.category_code = c.category_code
GROUP BY 1, f.category_code, f.currency

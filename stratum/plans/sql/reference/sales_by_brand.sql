SELECT p.brand_code, f.currency, max(p.brand_name) AS brand_name, count(*)::BIGINT AS lines, sum(f.quantity)::BIGINT AS units,
  sum(f.total_amount)::DECIMAL(28,2) AS total_amount, count(DISTINCT f.customer_id)::BIGINT AS customers,
  count(DISTINCT f.product_id)::BIGINT AS products
FROM fact_order_items f LEFT JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2

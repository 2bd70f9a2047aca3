WITH b AS (SELECT f.category_code, f.currency, p.brand_code, sum(f.total_amount)::DECIMAL(28,2) AS total_amount
  FROM fact_order_items f LEFT JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2, 3)
SELECT category_code, currency, brand_code, total_amount,
  CASE WHEN sum(total_amount) OVER (PARTITION BY category_code, currency) <> 0
       THEN total_amount::DOUBLE / (sum(total_amount) OVER (PARTITION BY category_code, currency))::DOUBLE END AS share,
  row_number() OVER (PARTITION BY category_code, currency ORDER BY total_amount DESC, brand_code NULLS LAST)::INTEGER AS rank
FROM b

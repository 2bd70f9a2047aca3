SELECT 'dim_product' AS table_name, (SELECT count(*) FROM dim_product)::BIGINT AS row_count, 0::BIGINT AS orphan_rows
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer), 0
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date), 0
UNION ALL SELECT 'fact_order_items', (SELECT count(*) FROM fact_order_items),
  (SELECT count(*) FROM fact_order_items f WHERE f.customer_id NOT IN (SELECT customer_id FROM dim_customer)
     OR f.product_id NOT IN (SELECT product_id FROM dim_product) OR f.date_key NOT IN (SELECT date_key FROM dim_date))

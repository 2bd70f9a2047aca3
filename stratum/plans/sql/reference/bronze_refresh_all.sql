SELECT 'brz_brands' AS table_name, count(*)::BIGINT AS row_count, 5 AS column_count FROM raw_brands
UNION ALL SELECT 'brz_category', count(*), 4 FROM raw_category
UNION ALL SELECT 'brz_customer', count(*), 7 FROM raw_customers
UNION ALL SELECT 'brz_date', count(*), 7 FROM raw_dates
UNION ALL SELECT 'brz_order_items', count(*), 15 FROM raw_order_items
UNION ALL SELECT 'brz_products', count(*), 14 FROM raw_products

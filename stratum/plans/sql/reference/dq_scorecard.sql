SELECT 'raw_brands' AS feed, (SELECT count(*) FROM raw_brands)::BIGINT AS rows,
    ((SELECT count(*) FROM raw_brands) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_brands)))::BIGINT AS copy_rows,
    (SELECT count(*) FROM raw_brands WHERE (brand_code) IS NULL)::BIGINT AS null_key_rows,
    (SELECT count(DISTINCT brand_code) FROM raw_brands)::BIGINT AS distinct_keys,
    (SELECT count(*) FROM (SELECT brand_code AS k FROM raw_brands WHERE (brand_code) IS NOT NULL GROUP BY 1 HAVING count(*) >= 2))::BIGINT AS repeated_keys,
    (SELECT count(DISTINCT src_file) FROM raw_brands)::BIGINT AS files
UNION ALL SELECT 'raw_category' AS feed, (SELECT count(*) FROM raw_category)::BIGINT AS rows,
    ((SELECT count(*) FROM raw_category) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_category)))::BIGINT AS copy_rows,
    (SELECT count(*) FROM raw_category WHERE (category_code) IS NULL)::BIGINT AS null_key_rows,
    (SELECT count(DISTINCT category_code) FROM raw_category)::BIGINT AS distinct_keys,
    (SELECT count(*) FROM (SELECT category_code AS k FROM raw_category WHERE (category_code) IS NOT NULL GROUP BY 1 HAVING count(*) >= 2))::BIGINT AS repeated_keys,
    (SELECT count(DISTINCT src_file) FROM raw_category)::BIGINT AS files
UNION ALL SELECT 'raw_customers' AS feed, (SELECT count(*) FROM raw_customers)::BIGINT AS rows,
    ((SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)))::BIGINT AS copy_rows,
    (SELECT count(*) FROM raw_customers WHERE (customer_id) IS NULL)::BIGINT AS null_key_rows,
    (SELECT count(DISTINCT customer_id) FROM raw_customers)::BIGINT AS distinct_keys,
    (SELECT count(*) FROM (SELECT customer_id AS k FROM raw_customers WHERE (customer_id) IS NOT NULL GROUP BY 1 HAVING count(*) >= 2))::BIGINT AS repeated_keys,
    (SELECT count(DISTINCT src_file) FROM raw_customers)::BIGINT AS files
UNION ALL SELECT 'raw_dates' AS feed, (SELECT count(*) FROM raw_dates)::BIGINT AS rows,
    ((SELECT count(*) FROM raw_dates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_dates)))::BIGINT AS copy_rows,
    (SELECT count(*) FROM raw_dates WHERE (date) IS NULL)::BIGINT AS null_key_rows,
    (SELECT count(DISTINCT date) FROM raw_dates)::BIGINT AS distinct_keys,
    (SELECT count(*) FROM (SELECT date AS k FROM raw_dates WHERE (date) IS NOT NULL GROUP BY 1 HAVING count(*) >= 2))::BIGINT AS repeated_keys,
    (SELECT count(DISTINCT src_file) FROM raw_dates)::BIGINT AS files
UNION ALL SELECT 'raw_order_items' AS feed, (SELECT count(*) FROM raw_order_items)::BIGINT AS rows,
    ((SELECT count(*) FROM raw_order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)))::BIGINT AS copy_rows,
    (SELECT count(*) FROM raw_order_items WHERE (order_id::VARCHAR || '-' || item_seq::VARCHAR) IS NULL)::BIGINT AS null_key_rows,
    (SELECT count(DISTINCT order_id::VARCHAR || '-' || item_seq::VARCHAR) FROM raw_order_items)::BIGINT AS distinct_keys,
    (SELECT count(*) FROM (SELECT order_id::VARCHAR || '-' || item_seq::VARCHAR AS k FROM raw_order_items WHERE (order_id::VARCHAR || '-' || item_seq::VARCHAR) IS NOT NULL GROUP BY 1 HAVING count(*) >= 2))::BIGINT AS repeated_keys,
    (SELECT count(DISTINCT src_file) FROM raw_order_items)::BIGINT AS files
UNION ALL SELECT 'raw_products' AS feed, (SELECT count(*) FROM raw_products)::BIGINT AS rows,
    ((SELECT count(*) FROM raw_products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)))::BIGINT AS copy_rows,
    (SELECT count(*) FROM raw_products WHERE (product_id) IS NULL)::BIGINT AS null_key_rows,
    (SELECT count(DISTINCT product_id) FROM raw_products)::BIGINT AS distinct_keys,
    (SELECT count(*) FROM (SELECT product_id AS k FROM raw_products WHERE (product_id) IS NOT NULL GROUP BY 1 HAVING count(*) >= 2))::BIGINT AS repeated_keys,
    (SELECT count(DISTINCT src_file) FROM raw_products)::BIGINT AS files

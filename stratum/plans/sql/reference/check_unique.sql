SELECT 'raw_brands' AS feed, brand_code AS key_value, count(*)::BIGINT AS row_count, count(DISTINCT ROW(brand_code, brand_name, category_code))::BIGINT AS versions, CASE WHEN count(DISTINCT ROW(brand_code, brand_name, category_code)) = 1 THEN 'exact' ELSE 'conflict' END AS kind FROM raw_brands WHERE brand_code IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'raw_category' AS feed, category_code AS key_value, count(*)::BIGINT AS row_count, count(DISTINCT ROW(category_code, category_name))::BIGINT AS versions, CASE WHEN count(DISTINCT ROW(category_code, category_name)) = 1 THEN 'exact' ELSE 'conflict' END AS kind FROM raw_category WHERE category_code IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'raw_customers' AS feed, customer_id AS key_value, count(*)::BIGINT AS row_count, count(DISTINCT ROW(customer_id, phone, country_code, country, state))::BIGINT AS versions, CASE WHEN count(DISTINCT ROW(customer_id, phone, country_code, country, state)) = 1 THEN 'exact' ELSE 'conflict' END AS kind FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'raw_dates' AS feed, date AS key_value, count(*)::BIGINT AS row_count, count(DISTINCT ROW(date, year, day_name, quarter, week_of_year))::BIGINT AS versions, CASE WHEN count(DISTINCT ROW(date, year, day_name, quarter, week_of_year)) = 1 THEN 'exact' ELSE 'conflict' END AS kind FROM raw_dates WHERE date IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'raw_order_items' AS feed, order_id::VARCHAR || '-' || item_seq::VARCHAR AS key_value, count(*)::BIGINT AS row_count, count(DISTINCT ROW(dt, order_ts, customer_id, order_id, item_seq, product_id, quantity, unit_price_currency, unit_price, discount_pct, tax_amount, channel, coupon_code))::BIGINT AS versions, CASE WHEN count(DISTINCT ROW(dt, order_ts, customer_id, order_id, item_seq, product_id, quantity, unit_price_currency, unit_price, discount_pct, tax_amount, channel, coupon_code)) = 1 THEN 'exact' ELSE 'conflict' END AS kind FROM raw_order_items WHERE order_id::VARCHAR || '-' || item_seq::VARCHAR IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'raw_products' AS feed, product_id AS key_value, count(*)::BIGINT AS row_count, count(DISTINCT ROW(product_id, sku, category_code, brand_code, color, size, material, weight_grams, length_cm, width_cm, height_cm, rating_count))::BIGINT AS versions, CASE WHEN count(DISTINCT ROW(product_id, sku, category_code, brand_code, color, size, material, weight_grams, length_cm, width_cm, height_cm, rating_count)) = 1 THEN 'exact' ELSE 'conflict' END AS kind FROM raw_products WHERE product_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2

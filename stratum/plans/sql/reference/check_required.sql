SELECT 'raw_brands' AS feed, 'brand_code' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE (brand_code IS NULL OR regexp_full_match(brand_code, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]*')))::BIGINT AS missing_rows FROM raw_brands
UNION ALL SELECT 'raw_category' AS feed, 'category_code' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE (category_code IS NULL OR regexp_full_match(category_code, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]*')))::BIGINT AS missing_rows FROM raw_category
UNION ALL SELECT 'raw_customers' AS feed, 'customer_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE (customer_id IS NULL OR regexp_full_match(customer_id, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]*')))::BIGINT AS missing_rows FROM raw_customers
UNION ALL SELECT 'raw_dates' AS feed, 'date' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE (date IS NULL OR regexp_full_match(date, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]*')))::BIGINT AS missing_rows FROM raw_dates
UNION ALL SELECT 'raw_products' AS feed, 'product_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE (product_id IS NULL OR regexp_full_match(product_id, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]*')))::BIGINT AS missing_rows FROM raw_products
UNION ALL SELECT 'raw_order_items' AS feed, 'dt' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE (dt IS NULL OR regexp_full_match(dt, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]*')))::BIGINT AS missing_rows FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS feed, 'order_ts' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE (order_ts IS NULL OR regexp_full_match(order_ts, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]*')))::BIGINT AS missing_rows FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS feed, 'customer_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE (customer_id IS NULL OR regexp_full_match(customer_id, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]*')))::BIGINT AS missing_rows FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS feed, 'product_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE (product_id IS NULL OR regexp_full_match(product_id, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]*')))::BIGINT AS missing_rows FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS feed, 'quantity' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE (quantity IS NULL OR regexp_full_match(quantity, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]*')))::BIGINT AS missing_rows FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS feed, 'unit_price' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE (unit_price IS NULL OR regexp_full_match(unit_price, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]*')))::BIGINT AS missing_rows FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS feed, 'unit_price_currency' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE (unit_price_currency IS NULL OR regexp_full_match(unit_price_currency, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]*')))::BIGINT AS missing_rows FROM raw_order_items

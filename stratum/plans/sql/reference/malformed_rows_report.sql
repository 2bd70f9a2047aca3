SELECT 'raw_dates' AS feed, src_file, date AS row_key, 'quarter' AS field, quarter AS raw_value FROM raw_dates WHERE quarter IS NOT NULL AND (CASE WHEN regexp_full_match(quarter, '[+-]?[0-9]+') THEN TRY_CAST(quarter AS INTEGER) END) IS NULL
UNION ALL SELECT 'raw_dates' AS feed, src_file, date AS row_key, 'week_of_year' AS field, week_of_year AS raw_value FROM raw_dates WHERE week_of_year IS NOT NULL AND (CASE WHEN regexp_full_match(week_of_year, '[+-]?[0-9]+') THEN TRY_CAST(week_of_year AS INTEGER) END) IS NULL
UNION ALL SELECT 'raw_order_items' AS feed, src_file, dt AS row_key, 'quantity' AS field, quantity AS raw_value FROM raw_order_items WHERE quantity IS NOT NULL AND (CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END) IS NULL
UNION ALL SELECT 'raw_order_items' AS feed, src_file, dt AS row_key, 'unit_price' AS field, unit_price AS raw_value FROM raw_order_items WHERE unit_price IS NOT NULL AND (CASE WHEN regexp_full_match(unit_price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(unit_price AS FLOAT) END) IS NULL
UNION ALL SELECT 'raw_order_items' AS feed, src_file, dt AS row_key, 'tax_amount' AS field, tax_amount AS raw_value FROM raw_order_items WHERE tax_amount IS NOT NULL AND (CASE WHEN regexp_full_match(tax_amount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(tax_amount AS FLOAT) END) IS NULL
UNION ALL SELECT 'raw_products' AS feed, src_file, product_id AS row_key, 'width_cm' AS field, width_cm AS raw_value FROM raw_products WHERE width_cm IS NOT NULL AND (CASE WHEN regexp_full_match(width_cm, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(width_cm AS FLOAT) END) IS NULL
UNION ALL SELECT 'raw_products' AS feed, src_file, product_id AS row_key, 'height_cm' AS field, height_cm AS raw_value FROM raw_products WHERE height_cm IS NOT NULL AND (CASE WHEN regexp_full_match(height_cm, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(height_cm AS FLOAT) END) IS NULL
UNION ALL SELECT 'raw_products' AS feed, src_file, product_id AS row_key, 'rating_count' AS field, rating_count AS raw_value FROM raw_products WHERE rating_count IS NOT NULL AND (CASE WHEN regexp_full_match(rating_count, '[+-]?[0-9]+') THEN TRY_CAST(rating_count AS INTEGER) END) IS NULL

SELECT product_id, sku, category_code, brand_code, color, size, material, weight_grams, length_cm,
    CASE WHEN regexp_full_match(width_cm, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(width_cm AS FLOAT) END AS width_cm, CASE WHEN regexp_full_match(height_cm, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(height_cm AS FLOAT) END AS height_cm, CASE WHEN regexp_full_match(rating_count, '[+-]?[0-9]+') THEN TRY_CAST(rating_count AS INTEGER) END AS rating_count,
    src_file AS _source_file
FROM raw_products

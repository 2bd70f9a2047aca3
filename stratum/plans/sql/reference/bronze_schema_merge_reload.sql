SELECT category_code, NULL::VARCHAR AS category_name, src_file AS _source_file,
    upper(trim(category_code, ' ')) AS display_code FROM raw_category

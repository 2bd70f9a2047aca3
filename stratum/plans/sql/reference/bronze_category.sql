SELECT category_code, category_name, src_file AS _source_file FROM raw_category

SELECT brand_code, brand_name, category_code, src_file AS _source_file FROM raw_brands

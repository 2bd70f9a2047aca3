SELECT customer_id, phone, country_code, country, state, src_file AS _source_file FROM raw_customers

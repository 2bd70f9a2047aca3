SELECT product_id, brand_code, category_code FROM slv_products WHERE product_id NOT IN (SELECT product_id FROM slv_lines)

SELECT 'products.brand_code->brands' AS relation, v AS child_value, count(*)::BIGINT AS row_count FROM (SELECT (brand_code)::VARCHAR AS v FROM slv_products) WHERE v IS NOT NULL AND v NOT IN (SELECT (brand_code)::VARCHAR FROM slv_brands WHERE (brand_code) IS NOT NULL) GROUP BY 1, 2
UNION ALL SELECT 'products.category_code->category' AS relation, v AS child_value, count(*)::BIGINT AS row_count FROM (SELECT (category_code)::VARCHAR AS v FROM slv_products) WHERE v IS NOT NULL AND v NOT IN (SELECT (category_code)::VARCHAR FROM slv_category WHERE (category_code) IS NOT NULL) GROUP BY 1, 2
UNION ALL SELECT 'brands.category_code->category' AS relation, v AS child_value, count(*)::BIGINT AS row_count FROM (SELECT (category_code)::VARCHAR AS v FROM slv_brands) WHERE v IS NOT NULL AND v NOT IN (SELECT (category_code)::VARCHAR FROM slv_category WHERE (category_code) IS NOT NULL) GROUP BY 1, 2
UNION ALL SELECT 'order_items.customer_id->customers' AS relation, v AS child_value, count(*)::BIGINT AS row_count FROM (SELECT (customer_id)::VARCHAR AS v FROM slv_lines) WHERE v IS NOT NULL AND v NOT IN (SELECT (customer_id)::VARCHAR FROM slv_customers WHERE (customer_id) IS NOT NULL) GROUP BY 1, 2
UNION ALL SELECT 'order_items.product_id->products' AS relation, v AS child_value, count(*)::BIGINT AS row_count FROM (SELECT (product_id)::VARCHAR AS v FROM slv_lines) WHERE v IS NOT NULL AND v NOT IN (SELECT (product_id)::VARCHAR FROM slv_products WHERE (product_id) IS NOT NULL) GROUP BY 1, 2
UNION ALL SELECT 'order_items.order_date->date' AS relation, v AS child_value, count(*)::BIGINT AS row_count FROM (SELECT (strftime(order_date, '%Y-%m-%d'))::VARCHAR AS v FROM slv_lines) WHERE v IS NOT NULL AND v NOT IN (SELECT (strftime(date, '%Y-%m-%d'))::VARCHAR FROM slv_date WHERE (strftime(date, '%Y-%m-%d')) IS NOT NULL) GROUP BY 1, 2

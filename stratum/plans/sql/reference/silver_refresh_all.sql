SELECT table_name, input_rows, output_rows, rejected_rows, (input_rows - output_rows - rejected_rows)::BIGINT AS dropped_rows FROM (
  SELECT 'slv_category' AS table_name, (SELECT count(*) FROM raw_category)::BIGINT AS input_rows, (SELECT count(*) FROM slv_category)::BIGINT AS output_rows, 0::BIGINT AS rejected_rows
  UNION ALL SELECT 'slv_brands', (SELECT count(*) FROM raw_brands), (SELECT count(*) FROM slv_brands), 0
  UNION ALL SELECT 'slv_date', (SELECT count(*) FROM raw_dates), (SELECT count(*) FROM slv_date), 0
  UNION ALL SELECT 'slv_customers', (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM slv_customers), 0
  UNION ALL SELECT 'slv_products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM slv_products), 0
  UNION ALL SELECT 'slv_order_items', (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM slv_lines),
                   (SELECT count(*) FROM line_checked WHERE reason IS NOT NULL))

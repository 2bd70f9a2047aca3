SELECT key_type, rank, key_value, lines, lines::DOUBLE / (SELECT count(*) FROM slv_lines) AS share FROM (
  SELECT 'customer' AS key_type, customer_id AS key_value, count(*)::BIGINT AS lines,
         row_number() OVER (ORDER BY count(*) DESC, customer_id)::INTEGER AS rank FROM slv_lines GROUP BY customer_id
  UNION ALL
  SELECT 'product', product_id, count(*)::BIGINT, row_number() OVER (ORDER BY count(*) DESC, product_id)::INTEGER
  FROM slv_lines GROUP BY product_id) WHERE rank <= 10

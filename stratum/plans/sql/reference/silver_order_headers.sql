SELECT order_id, nullif(lower(trim(order_status, ' ')), '') AS order_status, nullif(upper(trim(customer_id, ' ')), '') AS customer_id,
  nullif(upper(trim(ship_country_code, ' ')), '') AS ship_country_code, nullif(upper(trim(currency, ' ')), '') AS currency,
  CASE WHEN regexp_full_match(trim(line_count, ' '), '[0-9]+') THEN TRY_CAST(trim(line_count, ' ') AS INTEGER) END AS line_count,
  TRY_CAST(trim(order_total, ' ') AS DECIMAL(18,2)) AS order_total, src_file AS _source_file
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, src_file DESC) AS rn FROM raw_order_headers) WHERE rn = 1

WITH active AS (
  SELECT customer_id AS id, order_date AS day, TRUE AS ordered FROM slv_lines WHERE order_date IN (SELECT date FROM slv_date)
  UNION ALL
  SELECT cid, try_strptime(regexp_extract(src_file, 'customers_([0-9]{4}-[0-9]{2})', 1), '%Y-%m')::DATE, FALSE FROM cust_rows),
latest AS (SELECT max(day) AS last_order FROM active WHERE ordered),
gone AS (SELECT id FROM active WHERE id <> 'ERASED' GROUP BY id HAVING max(day) < (SELECT last_order - 365 FROM latest)),
versions AS (
  SELECT cid, lag(cid) OVER w IS NULL OR lag(ROW(phone, country_code, country, state)) OVER w IS DISTINCT FROM ROW(phone, country_code, country, state) AS starts
  FROM (
    SELECT cid, src_file, trim(phone, ' ') AS phone, upper(trim(country_code, ' ')) AS country_code, trim(country, ' ') AS country, trim(state, ' ') AS state
    FROM (SELECT *, row_number() OVER (PARTITION BY cid, src_file ORDER BY
            (phone IS NULL)::INT + (country_code IS NULL)::INT + (country IS NULL)::INT + (state IS NULL)::INT,
            phone DESC NULLS LAST, country_code DESC NULLS LAST, country DESC NULLS LAST, state DESC NULLS LAST) AS rn
          FROM cust_rows WHERE cid IS NOT NULL) WHERE rn = 1)
  WINDOW w AS (PARTITION BY cid ORDER BY src_file)),
held AS (
  SELECT 'brz_customer' AS table_name, cid AS id, FALSE AS sales FROM cust_rows
  UNION ALL SELECT 'slv_customers', customer_id, FALSE FROM slv_customers
  UNION ALL SELECT 'slv_customers_history', cid, FALSE FROM versions WHERE starts
  UNION ALL SELECT 'dim_customer', customer_id, FALSE FROM dim_customer
  UNION ALL SELECT 'brz_order_items', upper(trim(customer_id, ' ')), TRUE FROM raw_order_items
  UNION ALL SELECT 'slv_order_items', customer_id, TRUE FROM slv_lines
  UNION ALL SELECT 'slv_order_headers', upper(trim(customer_id, ' ')), TRUE
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, src_file DESC) AS rn FROM raw_order_headers) WHERE rn = 1
  UNION ALL SELECT 'fact_order_items', customer_id, TRUE FROM fact_order_items)
SELECT table_name, count(*)::BIGINT AS rows_before,
  count(*) FILTER (WHERE NOT sales AND gone.id IS NOT NULL)::BIGINT AS deleted_rows,
  count(*) FILTER (WHERE sales AND gone.id IS NOT NULL)::BIGINT AS anonymised_rows
FROM held LEFT JOIN gone ON held.id = gone.id GROUP BY table_name

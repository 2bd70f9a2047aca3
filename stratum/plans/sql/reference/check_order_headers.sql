WITH headers AS (
  SELECT order_id, nullif(upper(trim(customer_id, ' ')), '') AS customer_id, nullif(upper(trim(currency, ' ')), '') AS currency,
    CASE WHEN regexp_full_match(trim(line_count, ' '), '[0-9]+') THEN TRY_CAST(trim(line_count, ' ') AS INTEGER) END AS line_count,
    TRY_CAST(trim(order_total, ' ') AS DECIMAL(18,2)) AS order_total
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, src_file DESC) AS rn FROM raw_order_headers) WHERE rn = 1),
counted AS (SELECT order_id, count(*) AS n, count(reason) AS rejected FROM line_checked GROUP BY 1),
money AS (SELECT order_id, min(customer_id) AS buyer, sum(total_amount)::DECIMAL(28,2) AS total, list(DISTINCT currency) AS currencies FROM fact_order_items GROUP BY 1)
SELECT order_id, 'no_lines' AS finding, NULL::VARCHAR AS header_value, NULL::VARCHAR AS lines_value FROM headers ANTI JOIN counted USING (order_id)
UNION ALL SELECT order_id, 'no_header', NULL, NULL FROM counted ANTI JOIN headers USING (order_id)
UNION ALL SELECT order_id, 'line_count', line_count::VARCHAR, n::VARCHAR FROM headers JOIN counted USING (order_id) WHERE line_count <> n
UNION ALL SELECT order_id, 'customer', customer_id, buyer FROM headers JOIN money USING (order_id) WHERE customer_id <> buyer
UNION ALL SELECT order_id, 'total', order_total::VARCHAR, total::VARCHAR FROM headers JOIN money USING (order_id) JOIN counted USING (order_id)
  WHERE rejected = 0 AND currencies = [currency] AND order_total <> total

WITH records AS (
  SELECT order_id, item_seq, CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity, ' ') AS BIGINT) END AS change,
    CASE WHEN regexp_full_match(return_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(return_dt, '%Y-%m-%d')::DATE END AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY return_id ORDER BY src_file DESC) AS rn FROM raw_returns) WHERE rn = 1),
per_line AS (
  SELECT order_id, item_seq, max(change) = 0 AS cancelled, -sum(change) AS back, max(d) AS last_return_date FROM records WHERE change <= 0 GROUP BY ALL),
units AS (SELECT f.*, r.*  EXCLUDE (order_id, item_seq), CASE WHEN cancelled THEN quantity ELSE least(back, quantity) END::BIGINT AS returned_units
  FROM fact_order_items f JOIN per_line r USING (order_id, item_seq))
SELECT order_id, item_seq, order_date, customer_id, product_id, currency, CASE WHEN cancelled THEN 'cancelled' ELSE 'returned' END AS kind, returned_units,
  -- Whole cents plus one if the rest is half a cent or more, in integers.
  ((((total_amount * 100)::HUGEINT * returned_units * 2 + sign(total_amount)::HUGEINT * quantity) // (2 * quantity))::DECIMAL(28,2) * 0.01::DECIMAL(3,2))::DECIMAL(18,2) AS refund_amount,
  last_return_date
FROM units

WITH months AS (SELECT DISTINCT date_trunc('month', try_strptime(dt, '%Y-%m-%d'))::DATE AS m FROM raw_order_items WHERE try_strptime(dt, '%Y-%m-%d') IS NOT NULL),
then_current AS (
  SELECT * FROM (SELECT m, i.*, row_number() OVER (PARTITION BY m, order_id, item_seq ORDER BY landed_at DESC, src_file DESC) AS rn
                 FROM months JOIN raw_order_items i ON i.landed_at < m + INTERVAL 1 MONTH) WHERE rn = 1),
typed AS (
  SELECT m, date_trunc('month', try_strptime(dt, '%Y-%m-%d'))::DATE AS order_month, nullif(upper(trim(unit_price_currency, ' ')), '') AS currency,
    nullif(trim(customer_id, ' '), '') AS c, nullif(trim(product_id, ' '), '') AS p,
    TRY_CAST(CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+([.]0)?') THEN regexp_replace(trim(quantity, ' '), '[.]0$', '') END AS INTEGER) AS q,
    TRY_CAST(replace(regexp_replace(trim(unit_price, ' '), '^[$]', ''), ',', '.') AS DECIMAL(18,2)) AS u,
    coalesce(TRY_CAST(regexp_replace(trim(discount_pct, ' '), '%$', '') AS DECIMAL(5,2)), 0) AS pct,
    coalesce(TRY_CAST(trim(tax_amount, ' ') AS DECIMAL(18,2)), 0) AS tax
  FROM then_current),
closed AS (
  SELECT order_month, currency, count(*) AS n, sum((q * u)::DECIMAL(18,2) - round((q * u)::DECIMAL(18,2) * pct * 0.01::DECIMAL(3,2), 2)::DECIMAL(18,2) + tax) AS a
  FROM typed WHERE order_month = m AND c IS NOT NULL AND p IS NOT NULL AND q >= 1 AND u >= 0 AND currency IS NOT NULL GROUP BY ALL),
present AS (SELECT date_trunc('month', order_date)::DATE AS order_month, currency, count(*) AS n, sum(total_amount) AS a FROM fact_order_items GROUP BY ALL)
SELECT order_month, currency, coalesce(c.n, 0) AS closed_lines, coalesce(p.n, 0) AS current_lines, coalesce(c.a, 0) AS closed_amount,
  coalesce(p.a, 0) AS current_amount, coalesce(p.a, 0) - coalesce(c.a, 0) AS restated_amount
FROM closed c FULL JOIN present p USING (order_month, currency)

WITH m AS (SELECT product_id, currency, max(unit_price) FILTER (WHERE rn = ceil(n / 2.0)) AS median_price FROM (
    SELECT product_id, currency, unit_price, row_number() OVER (PARTITION BY product_id, currency ORDER BY unit_price) AS rn,
           count(*) OVER (PARTITION BY product_id, currency) AS n FROM slv_lines) GROUP BY 1, 2)
SELECT l.order_id, l.item_seq, l.product_id, l.currency, l.unit_price, m.median_price,
  l.unit_price::DOUBLE / m.median_price::DOUBLE AS ratio
FROM slv_lines l JOIN m ON m.product_id = l.product_id AND m.currency = l.currency
WHERE m.median_price > 0 AND (l.unit_price < m.median_price / 2 OR l.unit_price > m.median_price * 2)

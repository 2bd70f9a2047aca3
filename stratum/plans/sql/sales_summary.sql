-- Lines, units and money per order year, product category and currency.
-- Money is summed per currency only; a null category is its own group.
-- The fact is aggregated first, so only the small result meets the names.
WITH sales AS (
    SELECT
        year(order_date)                AS order_year,
        category_code,
        currency,
        count(*)                        AS lines,
        CAST(sum(quantity) AS BIGINT)   AS units,
        sum(gross_amount)               AS gross_amount,
        sum(discount_amount)            AS discount_amount,
        sum(tax_amount)                 AS tax_amount,
        sum(total_amount)               AS total_amount
    FROM fact_order_items
    GROUP BY year(order_date), category_code, currency
),
category_names AS (
    SELECT category_code, max(category_name) AS category_name
    FROM dim_product
    WHERE category_code IS NOT NULL
    GROUP BY category_code
)
SELECT s.order_year, s.category_code, n.category_name, s.currency, s.lines, s.units,
       s.gross_amount, s.discount_amount, s.tax_amount, s.total_amount
FROM sales s
LEFT JOIN category_names n ON s.category_code = n.category_code

WITH lines AS (
  SELECT date_trunc('month', order_date)::DATE AS order_month, category_code, coalesce(c.country_code, 'Unknown') AS country_code, channel, currency,
    quantity, total_amount, order_id, f.customer_id
  FROM fact_order_items f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(order_month) = 0 THEN 'order_month' END, CASE WHEN grouping(category_code) = 0 THEN 'category_code' END,
    CASE WHEN grouping(country_code) = 0 THEN 'country_code' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END), ''), 'all') AS grouped_by,
  order_month, category_code, country_code, channel, currency, count(*) AS lines, sum(quantity)::BIGINT AS units,
  sum(total_amount)::DECIMAL(28,2) AS total_amount, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM lines GROUP BY currency, CUBE (order_month, category_code, country_code, channel)

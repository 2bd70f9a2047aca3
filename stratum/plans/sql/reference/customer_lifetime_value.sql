WITH latest AS (SELECT max(order_date) AS as_of FROM fact_order_items WHERE order_date IN (SELECT date FROM slv_date)),
per AS (SELECT customer_id, currency, count(DISTINCT order_id) AS orders, sum(total_amount) AS spend_to_date,
    count(DISTINCT order_id) FILTER (order_date > as_of - 365 AND order_date <= as_of) AS orders_last_year
  FROM fact_order_items, latest GROUP BY ALL)
SELECT *, spend_to_date::DOUBLE / orders AS avg_order_value, orders_last_year * (spend_to_date::DOUBLE / orders) AS projected_next_year FROM per

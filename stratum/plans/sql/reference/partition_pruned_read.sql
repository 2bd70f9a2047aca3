SELECT order_id, item_seq, date_key, order_date, customer_id, product_id, currency, quantity, total_amount
FROM fact_order_items WHERE order_date >= DATE '2025-11-01' AND order_date < DATE '2025-12-01'

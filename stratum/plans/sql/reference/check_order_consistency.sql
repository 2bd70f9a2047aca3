SELECT * FROM (
SELECT order_id, 'order_date' AS attribute, count(DISTINCT ROW(order_date))::BIGINT AS distinct_values, count(*)::BIGINT AS lines FROM slv_lines GROUP BY order_id
UNION ALL SELECT order_id, 'order_ts' AS attribute, count(DISTINCT ROW(order_ts))::BIGINT AS distinct_values, count(*)::BIGINT AS lines FROM slv_lines GROUP BY order_id
UNION ALL SELECT order_id, 'customer_id' AS attribute, count(DISTINCT ROW(customer_id))::BIGINT AS distinct_values, count(*)::BIGINT AS lines FROM slv_lines GROUP BY order_id
UNION ALL SELECT order_id, 'currency' AS attribute, count(DISTINCT ROW(currency))::BIGINT AS distinct_values, count(*)::BIGINT AS lines FROM slv_lines GROUP BY order_id
UNION ALL SELECT order_id, 'channel' AS attribute, count(DISTINCT ROW(channel))::BIGINT AS distinct_values, count(*)::BIGINT AS lines FROM slv_lines GROUP BY order_id
UNION ALL SELECT order_id, 'coupon_code' AS attribute, count(DISTINCT ROW(coupon_code))::BIGINT AS distinct_values, count(*)::BIGINT AS lines FROM slv_lines GROUP BY order_id
) WHERE distinct_values >= 2

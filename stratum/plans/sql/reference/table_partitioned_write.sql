SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month, count(*)::BIGINT AS lines FROM fact_order_items GROUP BY 1, 2

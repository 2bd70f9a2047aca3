SELECT currency, rank, customer_id, total_amount, orders, share FROM (
  SELECT currency, customer_id, sum(total_amount)::DECIMAL(28,2) AS total_amount, count(DISTINCT order_id)::BIGINT AS orders,
         row_number() OVER (PARTITION BY currency ORDER BY sum(total_amount) DESC, customer_id)::INTEGER AS rank,
         sum(total_amount)::DOUBLE / (sum(sum(total_amount)) OVER (PARTITION BY currency))::DOUBLE AS share
  FROM fact_order_items GROUP BY 1, 2) WHERE rank <= 100

WITH b AS (
  SELECT customer_id, currency, max(order_date) AS last_order_date, count(DISTINCT order_id)::BIGINT AS frequency,
         sum(total_amount)::DECIMAL(28,2) AS monetary FROM fact_order_items GROUP BY 1, 2),
s AS (SELECT *, (SELECT max(order_date) FROM fact_order_items) - last_order_date AS recency_days,
  (1 + floor(5 * (rank() OVER (PARTITION BY currency ORDER BY last_order_date) - 1) / count(*) OVER (PARTITION BY currency)))::INTEGER AS r_score,
  (1 + floor(5 * (rank() OVER (PARTITION BY currency ORDER BY frequency) - 1) / count(*) OVER (PARTITION BY currency)))::INTEGER AS f_score,
  (1 + floor(5 * (rank() OVER (PARTITION BY currency ORDER BY monetary) - 1) / count(*) OVER (PARTITION BY currency)))::INTEGER AS m_score
  FROM b)
SELECT customer_id, currency, last_order_date, recency_days::INTEGER AS recency_days, frequency, monetary, r_score, f_score, m_score,
  r_score * 100 + f_score * 10 + m_score AS rfm FROM s

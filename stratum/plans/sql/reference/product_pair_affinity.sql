WITH b AS (SELECT DISTINCT order_id, product_id FROM slv_lines),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*)::BIGINT AS pair_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT p.product_a, p.product_b, p.pair_orders, p.pair_orders::DOUBLE / (SELECT count(DISTINCT order_id) FROM slv_lines) AS support,
  p.pair_orders::DOUBLE / sa.n AS confidence_a_b, p.pair_orders::DOUBLE / sb.n AS confidence_b_a,
  p.pair_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM slv_lines) / (sa.n::DOUBLE * sb.n) AS lift
FROM p JOIN s sa ON sa.product_id = p.product_a JOIN s sb ON sb.product_id = p.product_b

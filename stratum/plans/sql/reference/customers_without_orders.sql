SELECT c.customer_id, c.country_code, c.state, s.signup_file FROM slv_customers c
LEFT JOIN (SELECT cid, min(src_file) AS signup_file FROM cust_rows WHERE cid IS NOT NULL GROUP BY 1) s ON s.cid = c.customer_id
WHERE c.customer_id NOT IN (SELECT customer_id FROM slv_lines)

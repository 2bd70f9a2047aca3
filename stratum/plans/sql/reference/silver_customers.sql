SELECT * FROM slv_customers

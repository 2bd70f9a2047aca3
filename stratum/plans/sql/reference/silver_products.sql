SELECT * FROM slv_products

SELECT * FROM slv_category

SELECT * FROM slv_date

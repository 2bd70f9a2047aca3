SELECT * FROM slv_brands

SELECT * FROM slv_lines

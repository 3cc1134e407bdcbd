-- The customer table after the file has been loaded.
-- uses: file_customers
SELECT * EXCLUDE (row_no, age) FROM file_customers

-- Each customer's last record in the file.
-- uses: file_customers
SELECT * FROM file_customers QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id)

-- The cleaned addresses of the customer file.
-- uses: file_customers
SELECT row_no, customer_id, postcode, street, house_number FROM file_customers

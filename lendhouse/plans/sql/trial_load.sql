-- The first five rows of the customer file.
SELECT row_no, customer_id, last_name, postcode, birth_date FROM existing_customers ORDER BY row_no LIMIT 5

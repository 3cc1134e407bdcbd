-- The dates of the customer file, and each customer's age.
-- uses: file_customers
SELECT row_no, customer_id, birth_date, id_card_valid_to, age FROM file_customers

-- The cleaned numbers, names and contact details of the customer file.
-- uses: file_customers
SELECT
    row_no, customer_id, customer_no, first_name, middle_name, last_name, salutation, honorific, gender, email, phone,
    occupation, id_card_no
FROM file_customers

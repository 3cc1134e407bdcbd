-- One registration per row of the customer file, counted from 501.
SELECT
    row_no,
    new_id,
    'Neukunden' AS topic,
    row_no::VARCHAR AS msg_key,
    array_to_string([coalesce(field, 'None') FOR field IN [
        'Neukunde', new_id::VARCHAR, customer_id::VARCHAR,
        customer_no, first_name, middle_name, last_name, salutation, postcode, street, house_number,
        email, phone, gender, birth_date, occupation, honorific, id_card_no, id_card_valid_to
    ]], '; ') AS msg_value
FROM (SELECT *, 500 + row_number() OVER (ORDER BY row_no) AS new_id FROM existing_customers)

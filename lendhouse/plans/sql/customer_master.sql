-- Each person's last known details and address, with the records and loans of all their ids.
-- uses: duplicate_customers, logged_moves
WITH records AS (
    SELECT
        *,
        row_number() OVER (ORDER BY source_kind, source_pos) AS turn,
        postcode IS NOT NULL OR street IS NOT NULL OR house_number IS NOT NULL AS has_address
    FROM core_customers
    JOIN duplicate_customers USING (customer_id)
), loans AS (
    SELECT person_id, count(*) AS loans
    FROM logged_moves
    JOIN duplicate_customers USING (customer_id)
    WHERE action_type = 'Leihe'
    GROUP BY person_id
)
SELECT
    person_id,
    arg_max(first_name, turn) AS first_name,
    arg_max(last_name, turn) AS last_name,
    arg_max(email, turn) AS email,
    arg_max(phone, turn) AS phone,
    arg_max(birth_date, turn) AS birth_date,
    arg_max(id_card_no, turn) AS id_card_no,
    last(postcode ORDER BY turn) FILTER (has_address) AS postcode,
    last(street ORDER BY turn) FILTER (has_address) AS street,
    last(house_number ORDER BY turn) FILTER (has_address) AS house_number,
    count(*) AS record_count,
    coalesce(max(loans.loans), 0) AS loan_count
FROM records
LEFT JOIN loans USING (person_id)
GROUP BY person_id

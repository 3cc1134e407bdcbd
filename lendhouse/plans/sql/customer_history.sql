-- A version for each customer record whose address differs from the one before.
-- uses: core_customers
WITH starts AS (
    SELECT customer_id, source_kind, source_pos, postcode, street, house_number, arrived_at AS valid_from
    FROM core_customers
    LEFT JOIN topic_messages ON seq = CASE WHEN source_kind = 'stream' THEN source_pos END
    WHERE customer_id IS NOT NULL
    WINDOW records AS (PARTITION BY customer_id ORDER BY source_kind, source_pos)
    QUALIFY row_number() OVER records = 1
        OR postcode IS DISTINCT FROM lag(postcode) OVER records
        OR street IS DISTINCT FROM lag(street) OVER records
        OR house_number IS DISTINCT FROM lag(house_number) OVER records
)
SELECT
    customer_id,
    (row_number() OVER versions)::INTEGER AS version_no,
    postcode, street, house_number, valid_from,
    lead(valid_from) OVER versions AS valid_to,
    lead(source_pos) OVER versions IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY customer_id ORDER BY source_kind, source_pos)

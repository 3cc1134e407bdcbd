-- Each customer id with all the ids that it reaches through shared cards, or shared emails and birth dates.
-- uses: core_customers
WITH RECURSIVE records AS (
    SELECT
        customer_id, id_card_no, birth_date,
        translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM core_customers
    WHERE customer_id IS NOT NULL
), links (here, there) AS MATERIALIZED (
    SELECT a.customer_id, b.customer_id FROM records AS a JOIN records AS b USING (id_card_no)
    UNION
    SELECT a.customer_id, b.customer_id FROM records AS a JOIN records AS b USING (email, birth_date)
), reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM records
    UNION
    SELECT customer_id, there FROM reached JOIN links ON here = other_id
)
SELECT customer_id, min(other_id) AS person_id, count(DISTINCT other_id) AS id_count FROM reached GROUP BY ALL

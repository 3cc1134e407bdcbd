-- The loan facts of log and messages together. Members that only the messages bring are numbered last.
-- uses: logged_events, core_loan_events, aged_customers
WITH all_events AS (
    SELECT 'log' AS source, * FROM logged_events UNION ALL BY NAME SELECT 'messages' AS source, * FROM core_loan_events
), pairs AS (
    SELECT
        customer_id,
        copy_id,
        max(loaned_at) AS loaned_at,
        max(returned_at) AS returned_at,
        (epoch_us(max(returned_at)) - epoch_us(max(loaned_at))) // 86400000000 AS duration_days
    FROM all_events
    WHERE copy_id IS NOT NULL
    GROUP BY customer_id, copy_id
), ages AS (
    SELECT age, row_number() OVER (ORDER BY min(source_kind), age) AS age_id
    FROM aged_customers
    WHERE age IS NOT NULL
    GROUP BY age
), locations AS (
    SELECT postcode, row_number() OVER (ORDER BY min(source_kind), postcode NULLS FIRST) AS location_id
    FROM aged_customers
    GROUP BY postcode
), dates AS (
    SELECT loaned_at, row_number() OVER (ORDER BY min(source), loaned_at) AS date_id
    FROM all_events
    WHERE loaned_at IS NOT NULL
    GROUP BY loaned_at
)
SELECT customer_id, copy_id, age_id, location_id, date_id, duration_days, age, postcode, loaned_at
FROM pairs
JOIN aged_customers USING (customer_id)
JOIN ages USING (age)
JOIN locations USING (postcode)
JOIN dates USING (loaned_at)

-- The loan facts of the transaction topic, with the customers of file and topic.
-- uses: core_loan_events, aged_customers
SELECT customer_id, copy_id, age, postcode, loaned_at, duration_days
FROM (
    SELECT
        customer_id,
        copy_id,
        max(loaned_at) AS loaned_at,
        max(returned_at) AS returned_at,
        (epoch_us(max(returned_at)) - epoch_us(max(loaned_at))) // 86400000000 AS duration_days
    FROM core_loan_events
    GROUP BY customer_id, copy_id
)
JOIN aged_customers USING (customer_id)
WHERE loaned_at IS NOT NULL AND age IS NOT NULL AND postcode IS NOT NULL

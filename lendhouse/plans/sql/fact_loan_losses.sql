-- The pairs that do not have exactly one loan fact.
-- uses: loan_durations, file_customers
SELECT
    customer_id,
    copy_id,
    CASE
        WHEN loaned_at IS NULL THEN 'no_loan'
        WHEN records = 0 THEN 'unknown_customer'
        WHEN fact_rows = 0 THEN 'incomplete_customer'
        ELSE 'multiplied'
    END AS reason,
    fact_rows
FROM (
    SELECT
        customer_id, copy_id, loaned_at,
        count(row_no) AS records,
        count(loaned_at) FILTER (birth_date IS NOT NULL AND postcode IS NOT NULL) AS fact_rows
    FROM loan_durations
    LEFT JOIN file_customers USING (customer_id)
    GROUP BY ALL
)
WHERE fact_rows <> 1

-- The loans without a return.
-- uses: loan_ledger
SELECT
    loan_seq, customer_id, copy_id, loaned_at,
    (epoch_us(TIMESTAMP '2024-10-01') - epoch_us(loaned_at)) // 86400000000 AS days_out,
    count(*) OVER (PARTITION BY customer_id, copy_id) AS pair_open_count
FROM loan_ledger
WHERE returned_at IS NULL

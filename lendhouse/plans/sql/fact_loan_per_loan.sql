-- One fact per ledger row whose customer's last record has an age and a postcode.
-- uses: loan_ledger, latest_customers, dim_book
SELECT
    loan_seq, copy_id, genre, age, postcode, loaned_at, interlibrary,
    (epoch_us(returned_at) - epoch_us(loaned_at)) // 86400000000 AS duration_days
FROM loan_ledger
JOIN latest_customers USING (customer_id)
LEFT JOIN dim_book USING (copy_id)
WHERE age IS NOT NULL AND postcode IS NOT NULL

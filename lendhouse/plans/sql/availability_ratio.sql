-- The share of the copies without an open loan.
-- uses: copy_status
SELECT
    count(*) AS copy_count,
    count(*) FILTER (status = 'on_loan') AS on_loan_count,
    1 - on_loan_count / nullif(copy_count, 0) AS availability
FROM copy_status

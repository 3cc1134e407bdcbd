-- The genres of each age band by their loans.
-- uses: book_loans, latest_customers
SELECT
    *,
    loan_count / sum(loan_count) OVER (PARTITION BY age_band) AS loan_share,
    (rank() OVER (PARTITION BY age_band ORDER BY loan_count DESC))::INTEGER AS place
FROM (
    SELECT (floor(age / 10) * 10)::INTEGER AS age_band, genre, count(*) AS loan_count
    FROM book_loans
    LEFT JOIN latest_customers USING (customer_id)
    GROUP BY ALL
)

-- The ten genres with the most loans.
-- uses: book_loans
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, genre NULLS FIRST))::INTEGER AS place,
    genre,
    count(*) AS loan_count,
    count(DISTINCT customer_id) AS reader_count
FROM book_loans
GROUP BY genre
QUALIFY place <= 10

-- The hundred books with the most loans.
-- uses: book_loans
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, book_id))::INTEGER AS place,
    book_id,
    title,
    count(*) AS loan_count,
    count(DISTINCT customer_id) AS reader_count
FROM book_loans
JOIN (SELECT book_id, first(title ORDER BY row_no) AS title FROM inventory GROUP BY ALL) USING (book_id)
GROUP BY book_id, title
QUALIFY place <= 100

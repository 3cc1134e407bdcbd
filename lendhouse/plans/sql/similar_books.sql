-- Every two books of a reader, kept if three in ten of their readers are shared.
-- uses: book_loans
WITH readings AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS readers
    FROM (SELECT DISTINCT customer_id, book_id FROM book_loans)
    QUALIFY readers >= 5
)
SELECT
    a.book_id AS book_a,
    b.book_id AS book_b,
    count(*) AS shared_readers,
    count(*) / (a.readers + b.readers - count(*)) AS similarity
FROM readings AS a
JOIN readings AS b USING (customer_id)
WHERE a.book_id < b.book_id
GROUP BY a.book_id, b.book_id, a.readers, b.readers
HAVING similarity >= 0.3

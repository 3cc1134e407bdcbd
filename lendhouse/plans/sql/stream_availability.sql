-- Each book's copies, out and on the shelf, after the whole log.
-- uses: copy_status, dim_book
SELECT
    book_id,
    count(*) AS copy_count,
    count(*) FILTER (status = 'on_loan') AS on_loan_count,
    count(*) FILTER (status = 'available') AS available_count
FROM dim_book
JOIN copy_status USING (copy_id)
GROUP BY ALL

-- The copies and books of each genre by status.
-- uses: copy_status, dim_book
SELECT genre, status, count(*) AS copy_count, count(DISTINCT book_id) AS book_count
FROM dim_book
JOIN copy_status USING (copy_id)
GROUP BY ALL

-- The copies of each book by status.
-- uses: copy_status
SELECT book_id, status, count(DISTINCT copy_id) AS copy_count
FROM inventory
JOIN copy_status USING (copy_id)
GROUP BY ALL

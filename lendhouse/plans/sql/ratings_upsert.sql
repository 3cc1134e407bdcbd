-- Each customer's last rating of each book, the file ahead of the messages.
-- uses: core_ratings
SELECT
    customer_id, book_id, score,
    CASE WHEN trim(review, ' ') NOT IN ('', 'None', 'nan', 'NaN') THEN trim(review, ' ') END AS review,
    source_kind,
    count(*) OVER (PARTITION BY customer_id, book_id) AS version_count
FROM (SELECT 'file' AS source_kind, * FROM book_ratings UNION ALL SELECT 'stream', * FROM core_ratings)
WHERE customer_id IS NOT NULL AND book_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, book_id ORDER BY source_kind DESC, row_no DESC) = 1

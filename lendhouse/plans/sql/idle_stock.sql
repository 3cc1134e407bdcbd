-- The copies without any movement since 2023-10-01.
-- uses: dim_book, loan_ledger
WITH usage AS (
    SELECT
        copy_id, book_id, genre,
        count(loan_id) AS loan_count,
        max(loaned_at) AS last_loaned_at,
        count(loan_id) FILTER (
            returned_at IS NULL OR loaned_at >= '2023-10-01' OR returned_at >= '2023-10-01'
        ) AS recent
    FROM dim_book
    LEFT JOIN loan_ledger USING (copy_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (recent), count(*) FILTER (recent > 0) OVER (PARTITION BY book_id) AS active_copy_count
FROM usage
QUALIFY recent = 0

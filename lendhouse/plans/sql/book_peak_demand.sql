-- The loans of a book that are running as each of them begins, at their most.
-- uses: dim_book, loan_ledger
WITH spans AS (
    SELECT book_id, loaned_at, coalesce(returned_at, 'infinity') AS ends_at
    FROM loan_ledger
    JOIN dim_book USING (copy_id)
    WHERE ends_at > loaned_at
), levels AS (
    SELECT book_id, instant, count(*) AS running
    FROM (SELECT DISTINCT book_id, loaned_at AS instant FROM spans)
    JOIN spans USING (book_id)
    WHERE loaned_at <= instant AND instant < ends_at
    GROUP BY ALL
)
SELECT book_id, copy_count, running AS peak_loans, instant AS first_peak_at
FROM levels
JOIN (SELECT book_id, count(*) AS copy_count FROM dim_book GROUP BY ALL) USING (book_id)
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY running DESC, instant) = 1

-- The pairs of copy and book that are not in the book dimension.
-- uses: dim_book
SELECT
    copy_id,
    book_id,
    CASE
        WHEN copy_id IS NULL THEN 'no_copy_id'
        WHEN count(*) OVER (PARTITION BY copy_id) > 1 THEN 'several_books'
        ELSE 'several_genres'
    END AS violation
FROM (SELECT copy_id, book_id FROM inventory WHERE book_id IS NOT NULL EXCEPT SELECT copy_id, book_id FROM dim_book)

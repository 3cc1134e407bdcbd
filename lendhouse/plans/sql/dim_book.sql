-- The copies that have exactly one combination of book and genre.
SELECT *
FROM (SELECT DISTINCT copy.copy_id, book_id, book.genre FROM inventory AS copy JOIN inventory AS book USING (book_id))
WHERE copy_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY copy_id) = 1

-- Each customer's last valid score of each book.
SELECT *
FROM book_ratings
WHERE customer_id IS NOT NULL AND book_id IS NOT NULL AND score BETWEEN 1 AND 10
QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id, book_id)

-- The ratings that have a review.
SELECT row_no, customer_id, book_id, score, review
FROM book_ratings
WHERE trim(review, ' ') NOT IN ('', 'None', 'nan', 'NaN')

-- The scores, reviews and borrowing raters of each book.
-- uses: valid_ratings, book_loans
SELECT
    book_id,
    count(*) AS rating_count,
    avg(score) AS mean_score,
    median(score) AS median_score,
    count(*) FILTER (trim(review, ' ') NOT IN ('', 'None', 'nan', 'NaN')) AS review_count,
    count(has_borrowed) AS borrower_count
FROM valid_ratings
LEFT JOIN (SELECT DISTINCT customer_id, book_id, true AS has_borrowed FROM book_loans) USING (customer_id, book_id)
GROUP BY ALL

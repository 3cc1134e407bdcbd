-- Each customer of the file across loans, ratings and fees.
-- uses: loan_ledger, dim_book, paid_fees
WITH borrowing AS (
    SELECT
        customer_id,
        count(*) AS loans,
        count(*) FILTER (returned_at IS NULL) AS still_out,
        max(loaned_at) AS last_loaned_at,
        avg((epoch_us(returned_at) - epoch_us(loaned_at)) // 86400000000) AS mean_duration_days
    FROM loan_ledger
    GROUP BY ALL
), favourites AS (
    SELECT customer_id, genre AS favourite_genre
    FROM loan_ledger
    JOIN dim_book USING (copy_id)
    WHERE genre IS NOT NULL
    GROUP BY customer_id, genre
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, genre) = 1
)
SELECT
    customer_id,
    coalesce(loans, 0) AS loan_count,
    coalesce(still_out, 0) AS open_count,
    last_loaned_at,
    mean_duration_days,
    favourite_genre,
    coalesce(rated, 0) AS rated_book_count,
    coalesce(paid, 0)::DECIMAL(18, 2) AS fees_paid
FROM (SELECT DISTINCT customer_id FROM existing_customers WHERE customer_id IS NOT NULL)
LEFT JOIN borrowing USING (customer_id)
LEFT JOIN favourites USING (customer_id)
LEFT JOIN (SELECT customer_id, count(DISTINCT book_id) AS rated FROM book_ratings GROUP BY ALL) USING (customer_id)
LEFT JOIN paid_fees USING (customer_id)

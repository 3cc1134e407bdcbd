-- Every two books of a basket, kept if they share three baskets.
-- uses: book_loans
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS own_baskets
    FROM (SELECT DISTINCT customer_id, event_ts, book_id FROM book_loans)
)
SELECT
    a.book_id AS book_a,
    b.book_id AS book_b,
    count(*) AS basket_count,
    count(*) * (SELECT count(DISTINCT (customer_id, event_ts)) FROM baskets) / (a.own_baskets * b.own_baskets) AS lift
FROM baskets AS a
JOIN baskets AS b USING (customer_id, event_ts)
WHERE a.book_id < b.book_id
GROUP BY a.book_id, b.book_id, a.own_baskets, b.own_baskets
HAVING count(*) >= 3

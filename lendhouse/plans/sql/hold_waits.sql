-- Each hold with the first loan of its book to its customer while it stood, and the hours until it ended.
-- uses: dim_book
WITH holds AS (
    SELECT DISTINCT * FROM book_holds WHERE customer_id IS NOT NULL AND book_id IS NOT NULL AND placed_at IS NOT NULL
), served AS (
    SELECT hold.*, min(loan.event_ts) AS picked_up_at
    FROM holds AS hold
    LEFT JOIN (SELECT * FROM loan_transactions JOIN dim_book USING (copy_id) WHERE action_type = 'Leihe') AS loan
        ON loan.customer_id = hold.customer_id
        AND loan.book_id = hold.book_id
        AND loan.event_ts BETWEEN hold.placed_at AND coalesce(hold.cancelled_at, 'infinity')
    GROUP BY ALL
), ended AS (
    SELECT *, coalesce(picked_up_at, cancelled_at, TIMESTAMP '2024-10-01') AS ended_at FROM served
)
SELECT
    hold_id, customer_id, book_id, placed_at, picked_up_at,
    CASE
        WHEN picked_up_at IS NOT NULL THEN 'picked_up' WHEN cancelled_at IS NOT NULL THEN 'cancelled' ELSE 'waiting'
    END AS outcome,
    CASE WHEN ended_at >= placed_at THEN (epoch_us(ended_at) - epoch_us(placed_at)) // 3600000000 END AS wait_hours
FROM ended

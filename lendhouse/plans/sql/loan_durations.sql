-- Each pair's latest loan and latest return.
-- uses: logged_events
SELECT
    customer_id,
    copy_id,
    max(loaned_at) AS loaned_at,
    max(returned_at) AS returned_at,
    (epoch_us(max(returned_at)) - epoch_us(max(loaned_at))) // 86400000000 AS duration_days
FROM logged_events
WHERE customer_id IS NOT NULL AND copy_id IS NOT NULL
GROUP BY customer_id, copy_id

-- The customers with loans out for more than 28 days on 2024-10-01.
-- uses: open_loans
SELECT
    customer_id,
    count(*) AS overdue_count,
    min(loaned_at) AS oldest_loaned_at,
    (max(fee) * count(*))::DECIMAL(18, 2) AS reminder_amount
FROM open_loans
LEFT JOIN (
    SELECT customer_id, max(reminder_fee) AS fee
    FROM memberships
    JOIN tier_prices USING (tier_id)
    WHERE member_since <= '2024-10-01' AND (member_until IS NULL OR member_until >= '2024-10-01')
    GROUP BY ALL
) USING (customer_id)
WHERE loaned_at < TIMESTAMP '2024-10-01' - INTERVAL 28 DAY
GROUP BY ALL

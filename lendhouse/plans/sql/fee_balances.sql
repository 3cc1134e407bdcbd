-- The dearest fee of every year of membership up to 2024-09-30, against the fees paid.
-- uses: paid_fees
WITH yearly AS (
    SELECT customer_id, fee_year, max(coalesce(annual_fee, 0)) AS fee
    FROM (
        SELECT *, unnest(generate_series(year(member_since), year(least(member_until, DATE '2024-09-30')))) AS fee_year
        FROM memberships
        WHERE member_since <= least(member_until, DATE '2024-09-30')
    )
    LEFT JOIN tier_prices USING (tier_id)
    GROUP BY ALL
)
SELECT
    customer_id,
    coalesce(due, 0)::DECIMAL(18, 2) AS amount_due,
    coalesce(paid, 0)::DECIMAL(18, 2) AS amount_paid,
    (amount_due - amount_paid)::DECIMAL(18, 2) AS balance
FROM (SELECT customer_id FROM memberships UNION SELECT customer_id FROM fee_receipts)
LEFT JOIN (SELECT customer_id, sum(fee) AS due FROM yearly GROUP BY ALL) USING (customer_id)
LEFT JOIN paid_fees USING (customer_id)
WHERE customer_id IS NOT NULL

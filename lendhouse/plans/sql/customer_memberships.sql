-- Each customer's running membership on 2024-10-01, or else their latest.
WITH chosen AS (
    SELECT *, member_until IS NULL OR member_until >= '2024-10-01' AS runs
    FROM memberships
    WHERE member_since <= '2024-10-01' AND (member_until IS NULL OR member_until >= member_since)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY runs DESC, member_since DESC, member_until DESC NULLS FIRST, tier_id DESC
    )
)
SELECT customer_id, tier_id, tier_name, member_since, member_until, coalesce(runs, false) AS is_member
FROM (SELECT DISTINCT customer_id FROM existing_customers WHERE customer_id IS NOT NULL)
LEFT JOIN chosen USING (customer_id)
LEFT JOIN tier_prices USING (tier_id)

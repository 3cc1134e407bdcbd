-- The rows of the log that lie more than a minute behind an earlier arrival.
SELECT *, (epoch_us(latest_seen_at) - epoch_us(event_ts)) // 1000000 AS delay_seconds
FROM (
    SELECT
        seq,
        event_ts,
        max(event_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_seen_at
    FROM loan_transactions
)
WHERE delay_seconds > 60

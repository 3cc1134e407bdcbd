-- Each customer's share in the ledger and the star of log and messages together.
-- uses: ledger_merge, mart_refresh
SELECT
    customer_id,
    count(*) FILTER (change_kind != 'inserted') AS logged_count,
    count(*) FILTER (change_kind = 'inserted') AS streamed_count,
    count(*) FILTER (change_kind = 'closed') AS carried_count,
    count(*) FILTER (returned_at IS NULL) AS open_count,
    min(loan_id) FILTER (returned_at IS NULL) AS first_open_loan_id,
    coalesce(max(unbooked), 0) AS unbooked_count,
    coalesce(max(facts), 0) AS fact_count,
    coalesce(max(days), 0)::BIGINT AS fact_days
FROM ledger_merge
LEFT JOIN (
    SELECT customer_id, count(*) AS unbooked
    FROM booked_moves
    WHERE history = 'both' AND outcome IN ('orphan', 'ambiguous')
    GROUP BY customer_id
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS facts, sum(duration_days) AS days FROM mart_refresh GROUP BY customer_id
) USING (customer_id)
GROUP BY customer_id

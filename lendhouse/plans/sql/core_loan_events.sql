-- The transaction messages as numbered events.
-- uses: clean_transactions
SELECT
    row_number() OVER (ORDER BY seq) - 1 AS event_id,
    customer_id,
    copy_id,
    CASE WHEN action_type = 'Leihe' THEN event_ts END AS loaned_at,
    CASE WHEN action_type = 'Rückgabe' THEN event_ts END AS returned_at,
    NULL::INTEGER AS renewal_status,
    NULL::INTEGER AS reminder_status,
    interlibrary
FROM clean_transactions

-- The ledger of each history.
-- uses: booked_moves
SELECT
    loan.history,
    loan.source AS opened_by,
    closing.source AS closed_by,
    row_number() OVER (PARTITION BY loan.history ORDER BY loan.source, loan.seq) AS loan_id,
    loan.loan_seq,
    loan.customer_id,
    loan.copy_id,
    loan.event_ts AS loaned_at,
    closing.event_ts AS returned_at,
    NULL::INTEGER AS renewal_status,
    NULL::INTEGER AS reminder_status,
    loan.interlibrary
FROM booked_moves AS loan
LEFT JOIN (SELECT * REPLACE (turn - 1 AS turn) FROM booked_moves WHERE outcome = 'closed') AS closing
    USING (history, customer_id, copy_id, turn)
WHERE loan.outcome = 'opened'

-- Every row of the log, with its time in the loan or the return column.
SELECT
    seq, customer_id, copy_id,
    CASE WHEN action_type = 'Leihe' THEN event_ts END AS loaned_at,
    CASE WHEN action_type = 'Rückgabe' THEN event_ts END AS returned_at
FROM loan_transactions

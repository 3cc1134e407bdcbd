-- The logged loans and returns without a customer, a copy or a time.
SELECT
    seq, action_type, event_ts, interlibrary, customer_id, copy_id,
    CASE WHEN customer_id IS NULL THEN 'no_customer' WHEN copy_id IS NULL THEN 'no_copy' ELSE 'no_time' END AS reason
FROM loan_transactions
WHERE action_type IN ('Leihe', 'Rückgabe') AND (customer_id IS NULL OR copy_id IS NULL OR event_ts IS NULL)

-- The loans and returns of the log that have a customer, a copy and a time.
SELECT *
FROM loan_transactions
WHERE action_type IN ('Leihe', 'Rückgabe') AND customer_id IS NOT NULL AND copy_id IS NOT NULL AND event_ts IS NOT NULL

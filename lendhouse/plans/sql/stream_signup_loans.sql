-- Each registration with the customer's loans from a day before it to a week after it.
-- uses: core_customers, clean_transactions
SELECT
    message.seq AS signup_seq, loan.seq AS loan_seq, customer_id, copy_id,
    arrived_at AS signed_up_at, event_ts AS loaned_at
FROM core_customers
JOIN topic_messages AS message ON message.seq = source_pos
JOIN clean_transactions AS loan USING (customer_id)
WHERE source_kind = 'stream'
    AND action_type = 'Leihe'
    AND event_ts >= arrived_at - INTERVAL 24 HOUR
    AND event_ts < arrived_at + INTERVAL 168 HOUR

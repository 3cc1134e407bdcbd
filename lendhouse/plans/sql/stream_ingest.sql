-- The size of each core table once all messages are consumed.
-- uses: message_rejects, core_loan_events, core_fee_payments, core_copies, core_books, stream_ledger
SELECT 'customers' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count
FROM core_customers
UNION ALL SELECT 'ratings', count(*), count(DISTINCT customer_id) FROM core_ratings
UNION ALL SELECT 'loan_events', count(*), count(DISTINCT customer_id) FROM core_loan_events
UNION ALL SELECT 'loan_ledger', count(*), count(DISTINCT customer_id) FROM stream_ledger
UNION ALL SELECT 'fee_payments', count(*), count(DISTINCT customer_id) FROM core_fee_payments
UNION ALL SELECT 'copies', count(*), NULL FROM core_copies
UNION ALL SELECT 'authors', count(*), NULL FROM core_authors
UNION ALL SELECT 'books', count(*), NULL FROM core_books
UNION ALL SELECT 'rejects', count(*), NULL FROM message_rejects
UNION ALL SELECT 'membership_tiers', 0, NULL

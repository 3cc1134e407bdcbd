-- The customer of every loan in the log.
SELECT seq AS loan_seq, customer_id FROM loan_transactions WHERE action_type = 'Leihe'

-- Each loan with the renewals that directly follow it, and the reminders paid on it.
-- uses: loan_ledger
WITH renewals AS (
    SELECT move.seq AS loan_seq
    FROM (SELECT * FROM loan_transactions WHERE action_type = 'Verlängerung') AS renewal
    ASOF JOIN logged_moves AS move
        ON move.customer_id = renewal.customer_id AND move.copy_id = renewal.copy_id AND renewal.seq > move.seq
), reminders AS (
    SELECT DISTINCT payment_id, loan_seq FROM loan_receipts WHERE payment_kind ILIKE 'Mahnung'
)
SELECT
    loan_seq, customer_id, copy_id, loaned_at, returned_at, interlibrary,
    (SELECT count(*) FROM renewals WHERE renewals.loan_seq = loan.loan_seq)::INTEGER AS renewal_status,
    (SELECT count(*) FROM reminders WHERE reminders.loan_seq = loan.loan_seq)::INTEGER AS reminder_status
FROM loan_ledger AS loan

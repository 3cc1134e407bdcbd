-- What each loan and return of the log does to the ledger.
-- uses: booked_moves
SELECT seq, customer_id, copy_id, event_ts, outcome, loan_seq, open_count FROM booked_moves WHERE history = 'log'

-- The returns of the log that close nothing.
-- uses: stream_ledger_changes
SELECT * EXCLUDE (loan_seq) FROM stream_ledger_changes WHERE outcome IN ('orphan', 'ambiguous')

-- The ledger of the log.
-- uses: ledgers
SELECT * EXCLUDE (history, opened_by, closed_by) FROM ledgers WHERE history = 'log'

-- The ledger of the transaction topic.
-- uses: ledgers
SELECT * EXCLUDE (history, opened_by, closed_by) FROM ledgers WHERE history = 'messages'

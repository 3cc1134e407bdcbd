-- The ledger of the log and the messages together, with what the messages did to each loan.
-- uses: ledgers
SELECT
    loan_id, customer_id, copy_id, loaned_at, returned_at,
    CASE 'messages' WHEN opened_by THEN 'inserted' WHEN closed_by THEN 'closed' ELSE 'unchanged' END AS change_kind
FROM ledgers
WHERE history = 'both'

-- Each loan against every earlier loan of its copy to another customer that was still running.
-- uses: loan_ledger
SELECT loan.loan_seq, loan.copy_id, loan.customer_id, loan.loaned_at, count(*) AS rival_count
FROM loan_ledger AS loan
JOIN loan_ledger AS rival ON rival.copy_id = loan.copy_id AND rival.customer_id <> loan.customer_id
WHERE loan.copy_id IN (SELECT copy_id FROM inventory)
    AND (rival.loaned_at, rival.loan_seq) < (loan.loaned_at, loan.loan_seq)
    AND (rival.returned_at IS NULL OR rival.returned_at > loan.loaned_at)
GROUP BY ALL

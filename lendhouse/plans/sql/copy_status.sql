-- Whether each copy of the stock file has an open loan.
-- uses: first_copy_rows, open_loans
SELECT copy_id, CASE WHEN copy_id IN (SELECT copy_id FROM open_loans) THEN 'on_loan' ELSE 'available' END AS status
FROM first_copy_rows

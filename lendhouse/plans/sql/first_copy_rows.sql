-- Each copy's first row in the stock file.
SELECT * FROM inventory WHERE copy_id IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY copy_id)

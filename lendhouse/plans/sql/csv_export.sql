-- The staged transactions with a row index. Empty text does not survive a CSV file.
-- uses: decode_transactions
SELECT row_number() OVER (ORDER BY seq) - 1 AS row_index, nullif(COLUMNS(* EXCLUDE (seq)), '') FROM decode_transactions

-- The cleaned records of the customer file.
-- uses: aged_customers
SELECT source_pos AS row_no, * EXCLUDE (source_kind, source_pos) FROM aged_customers WHERE source_kind = 'file'

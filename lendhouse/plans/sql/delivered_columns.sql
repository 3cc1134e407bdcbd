-- The columns that each file's header names.
-- uses: delivered_records
SELECT file_name, delimiter, encoding, unnest(range(len(fields)))::INTEGER AS column_no, unnest(fields) AS column_name
FROM delivered_records
WHERE is_header

-- How often each text stands in each column of the sound records.
-- uses: delivered_columns
SELECT
    file_name, column_no, column_name,
    CASE WHEN fields[column_no + 1] NOT IN ('', 'None', 'nan', 'NaN') THEN fields[column_no + 1] END AS cell_text,
    count(*) AS cell_count
FROM delivered_columns
JOIN delivered_records USING (file_name)
WHERE is_sound AND NOT is_header
GROUP BY ALL

-- Every column of the delivery with its type, and its file's dialect and counts.
-- uses: csv_scan_auto
WITH columns_seen AS (
    SELECT
        file_name, column_no,
        CASE
            WHEN bool_and(regexp_full_match(cell_text, '-?[0-9]+'))
                AND count(TRY_CAST(cell_text AS BIGINT)) = count(cell_text) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell_text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        END AS numeric_type,
        sum(cell_count) FILTER (cell_text IS NULL) AS missing
    FROM csv_scan_auto
    GROUP BY ALL
), file_sizes AS (
    SELECT
        file_name,
        count(*) FILTER (is_sound AND NOT is_header) AS row_count,
        count(*) FILTER (NOT is_sound) AS rejected_count
    FROM delivered_records
    GROUP BY ALL
)
SELECT
    file_name[:-5] AS table_name, column_no, column_name,
    coalesce(numeric_type, 'string') AS column_type,
    coalesce(missing, 0)::BIGINT AS null_count,
    delimiter, encoding, row_count, rejected_count
FROM delivered_columns
JOIN file_sizes USING (file_name)
LEFT JOIN columns_seen USING (file_name, column_no)

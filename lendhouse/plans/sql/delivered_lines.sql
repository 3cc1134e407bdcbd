-- The lines of the CSV files as Latin-1, and as UTF-8 where they are valid as that.
SELECT
    line_id,
    file_name,
    line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
    array_to_string(
        [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], ''
    ) AS latin_1,
    try(decode(line_bytes)) AS utf_8
FROM csv_lines
WHERE suffix(file_name, '.csv')

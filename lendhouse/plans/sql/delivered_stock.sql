-- The typed records of the delivered stock file, with their lines' positions.
-- uses: delivered_lines
SELECT
    line_id,
    TRY_CAST(regexp_extract(fields[1], '^ *(-?[0-9]+)(\.0+)? *$', 1) AS BIGINT) AS copy_id,
    TRY_CAST(regexp_extract(fields[2], '^ *(-?[0-9]+)(\.0+)? *$', 1) AS BIGINT) AS book_id,
    fields[3] AS title,
    fields[4] AS author,
    fields[5] AS origin,
    TRY_CAST(regexp_extract(fields[6], '^ *(-?[0-9]+)(\.0+)? *$', 1) AS INTEGER) AS pub_year,
    fields[7] AS genre,
    fields[8] AS copy_label,
    fields[9] AS copy_location,
    fields[10] AS copy_condition
FROM (
    SELECT
        line_id,
        [
            nullif(CASE WHEN prefix(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(latin_1 || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
        ] AS fields
    FROM delivered_lines
    WHERE file_name = 'Bestand.csv' AND NOT is_header
)
WHERE len(fields) = 10

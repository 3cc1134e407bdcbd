-- The fields of every header and non-empty line, under the encoding and delimiter of its file.
-- uses: delivered_lines
WITH decoded AS (
    SELECT
        *,
        CASE WHEN bool_and(utf_8 IS NOT NULL) OVER (PARTITION BY file_name) THEN 'UTF-8' ELSE 'cp1252' END AS encoding,
        -- The characters that cp1252 has from 128 to 159, where it defines any.
        translate(
            latin_1,
            array_to_string(
                [chr(code::INTEGER) FOR code IN range(128, 160) IF code NOT IN (129, 141, 143, 144, 157)], ''
            ),
            '€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ'
        ) AS cp1252
    FROM delivered_lines
), texts AS (
    SELECT file_name, is_header, encoding, if(encoding = 'UTF-8', utf_8, cp1252) AS line FROM decoded
), delimiters AS (
    SELECT file_name, first(candidate ORDER BY len(string_split(line, candidate)) DESC, preference) AS delimiter
    FROM (SELECT *, unnest([';', ',', chr(9)]) AS candidate, unnest([1, 2, 3]) AS preference FROM texts WHERE is_header)
    GROUP BY ALL
)
SELECT *, max(len(fields)) FILTER (is_header) OVER (PARTITION BY file_name) = len(fields) AS is_sound
FROM (
    SELECT
        file_name, is_header, encoding, delimiter,
        [
            CASE WHEN prefix(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(
                if(is_header, regexp_replace(line, '^(\x{FEFF}|ï»¿)', ''), line) || delimiter,
                '("(?:[^"]|"")*"|[^' || delimiter || ']*)' || delimiter,
                1
            )
        ] AS fields
    FROM texts
    JOIN delimiters USING (file_name)
    WHERE is_header OR line <> ''
)

-- The number of messages that the delivery gives each topic.
-- uses: delivered_records
WITH records AS (
    SELECT * FROM delivered_records WHERE is_sound AND NOT is_header
)
SELECT 'Bewertung' AS topic, count(*) AS message_count FROM records WHERE file_name = 'Rezensionen.csv'
UNION ALL
SELECT 'Neukunden', count(*) FROM records WHERE file_name = 'Kunde.csv'
UNION ALL
SELECT 'Transaktion', count(*)
FROM loan_transactions
WHERE action_type IN ('Leihe', 'Rückgabe')
    AND copy_id IN (
        SELECT TRY_CAST(regexp_extract(fields[1], '^ *(-?[0-9]+)(\.0+)? *$', 1) AS BIGINT)
        FROM records
        WHERE file_name = 'Katalog.csv'
    )

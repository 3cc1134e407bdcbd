-- The loans and returns of the transaction topic per hour and genre.
-- uses: clean_transactions
SELECT
    date_trunc('hour', event_ts) AS hour_start,
    genre,
    count(*) FILTER (action_type = 'Leihe') AS loan_count,
    count(*) FILTER (action_type = 'Rückgabe') AS return_count,
    count(*) FILTER (action_type = 'Leihe' AND interlibrary) AS interlibrary_count
FROM clean_transactions
WHERE action_type IN ('Leihe', 'Rückgabe')
GROUP BY ALL

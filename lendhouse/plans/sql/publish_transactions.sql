-- One message per logged loan or return of a known copy.
-- uses: first_copy_rows
SELECT
    seq,
    'Transaktion' AS topic,
    copy_id::VARCHAR AS msg_key,
    array_to_string([coalesce(field, 'None') FOR field IN [
        action_type,
        strftime(event_ts, '%Y-%m-%d %H:%M:%S'),
        CASE WHEN action_type = 'Leihe' AND interlibrary IS NOT NULL THEN if(interlibrary, 'True', 'False') END,
        customer_id::VARCHAR, copy_id::VARCHAR, title, author, pub_year, genre, copy_label, copy_location
    ]], '; ') AS msg_value
FROM loan_transactions
JOIN first_copy_rows USING (copy_id)
WHERE action_type IN ('Leihe', 'Rückgabe')

-- The messages of the three topics that reach no core table, by the step at which they fall out.
-- uses: clean_transactions, core_ratings, core_customers
WITH staged AS (
    SELECT seq FROM decode_transactions UNION SELECT seq FROM decode_ratings UNION SELECT seq FROM decode_customers
), with_both_ids AS (
    SELECT seq
    FROM decode_transactions
    WHERE TRY_CAST(regexp_extract(customer_id, '^ *(-?[0-9]+)(\.0+)? *$', 1) AS BIGINT) IS NOT NULL
        AND TRY_CAST(regexp_extract(copy_id, '^ *(-?[0-9]+)(\.0+)? *$', 1) AS BIGINT) IS NOT NULL
), accepted AS (
    SELECT seq FROM clean_transactions
    UNION SELECT seq FROM core_ratings
    UNION SELECT source_pos FROM core_customers WHERE source_kind = 'stream'
)
SELECT
    seq, topic, msg_key, msg_value,
    CASE
        WHEN msg_value IS NULL THEN 'no_value'
        WHEN seq NOT IN (FROM staged) THEN 'field_count'
        WHEN seq IN (FROM with_both_ids) THEN 'bad_time'
        ELSE 'bad_id'
    END AS reason
FROM topic_messages
WHERE topic IN ('Transaktion', 'Bewertung', 'Neukunden') AND seq NOT IN (FROM accepted)

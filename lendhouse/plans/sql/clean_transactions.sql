-- The typed transactions that have both ids and a time.
-- uses: decode_transactions
SELECT * FROM (
    SELECT
        seq,
        CASE WHEN action_type NOT IN ('', 'None', 'nan', 'NaN') THEN action_type END AS action_type,
        CASE
            WHEN regexp_full_match(event_ts, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND event_ts >= '0001'
            THEN TRY_CAST(event_ts AS TIMESTAMP)
        END AS event_ts,
        CASE
            WHEN regexp_matches(interlibrary, 'None|False') THEN false
            WHEN contains(interlibrary, 'True') THEN true
        END AS interlibrary,
        TRY_CAST(regexp_extract(customer_id, '^ *(-?[0-9]+)(\.0+)? *$', 1) AS BIGINT) AS customer_id,
        TRY_CAST(regexp_extract(copy_id, '^ *(-?[0-9]+)(\.0+)? *$', 1) AS BIGINT) AS copy_id,
        CASE WHEN title NOT IN ('', 'None', 'nan', 'NaN') THEN title END AS title,
        CASE WHEN author NOT IN ('', 'None', 'nan', 'NaN') THEN author END AS author,
        TRY_CAST(regexp_extract(pub_year, '^ *(-?[0-9]+)(\.0+)? *$', 1) AS INTEGER) AS pub_year,
        CASE WHEN genre NOT IN ('', 'None', 'nan', 'NaN') THEN genre END AS genre,
        CASE WHEN copy_label NOT IN ('', 'None', 'nan', 'NaN') THEN copy_label END AS copy_label,
        CASE WHEN copy_location NOT IN ('', 'None', 'nan', 'NaN') THEN copy_location END AS copy_location
    FROM decode_transactions
)
WHERE customer_id IS NOT NULL AND copy_id IS NOT NULL AND event_ts IS NOT NULL

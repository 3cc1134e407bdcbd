-- The typed rating messages that have both ids.
-- uses: decode_ratings
SELECT * FROM (
    SELECT
        seq,
        TRY_CAST(regexp_extract(customer_id, '^ *(-?[0-9]+)(\.0+)? *$', 1) AS BIGINT) AS customer_id,
        TRY_CAST(regexp_extract(book_id, '^ *(-?[0-9]+)(\.0+)? *$', 1) AS BIGINT) AS book_id,
        TRY_CAST(regexp_extract(score, '^ *(-?[0-9]+)(\.0+)? *$', 1) AS INTEGER) AS score,
        CASE WHEN review NOT IN ('', 'None', 'nan', 'NaN') THEN review END AS review
    FROM decode_ratings
)
WHERE customer_id IS NOT NULL AND book_id IS NOT NULL

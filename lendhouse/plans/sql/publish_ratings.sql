-- One message per rating and feed mode that takes it.
SELECT
    feed_mode,
    row_no,
    'Bewertung' AS topic,
    row_no::VARCHAR AS msg_key,
    array_to_string([coalesce(field, 'None') FOR field IN [
        'Bewertung', customer_id::VARCHAR, book_id::VARCHAR,
        if(feed_mode = 'R', NULL, score::VARCHAR),
        if(has_review, review, NULL)
    ]], '; ') AS msg_value
FROM (
    SELECT *, trim(review, ' ') NOT IN ('', 'None', 'nan', 'NaN') AS has_review, unnest(['all', 'RB', 'R']) AS feed_mode
    FROM book_ratings
)
WHERE feed_mode = 'all' OR has_review

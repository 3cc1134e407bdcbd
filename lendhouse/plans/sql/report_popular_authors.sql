-- The ten authors with the most loans in each quarter.
-- uses: logged_moves, first_copy_rows
SELECT
    quarter_start,
    (row_number() OVER (PARTITION BY quarter_start ORDER BY count(*) DESC, author))::INTEGER AS place,
    author,
    count(*) AS loan_count,
    count(DISTINCT customer_id) AS reader_count
FROM (SELECT *, date_trunc('quarter', event_ts)::DATE AS quarter_start FROM logged_moves WHERE action_type = 'Leihe')
JOIN first_copy_rows USING (copy_id)
WHERE author IS NOT NULL
GROUP BY quarter_start, author
QUALIFY place <= 10

-- The loans and returns of each month.
-- uses: logged_moves
WITH months AS (
    SELECT
        date_trunc('month', event_ts)::DATE AS month_start,
        count(*) FILTER (action_type = 'Leihe') AS loan_count,
        count(*) FILTER (action_type = 'Rückgabe') AS return_count,
        count(*) FILTER (action_type = 'Leihe' AND interlibrary) AS interlibrary_count,
        count(DISTINCT customer_id) FILTER (action_type = 'Leihe') AS borrower_count
    FROM logged_moves
    GROUP BY ALL
)
SELECT
    months.*,
    (sum(months.loan_count - months.return_count) OVER (ORDER BY months.month_start))::BIGINT AS net_out,
    months.loan_count / nullif(year_before.loan_count, 0) AS year_on_year
FROM months
LEFT JOIN months AS year_before ON year_before.month_start + INTERVAL 1 YEAR = months.month_start

-- The borrowers of each month by the month of their first loan.
-- uses: logged_moves
WITH cohort_loans AS (
    SELECT *, date_trunc('month', min(event_ts) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM logged_moves
    WHERE action_type = 'Leihe'
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, event_ts)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS reader_count,
    cohort_size,
    reader_count / cohort_size AS retention
FROM cohort_loans
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM cohort_loans GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size

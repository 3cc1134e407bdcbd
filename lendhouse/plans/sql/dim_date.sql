-- The loan times of the log, numbered in their order.
-- uses: logged_events
SELECT
    row_number() OVER (ORDER BY loaned_at) AS date_id,
    loaned_at,
    month(loaned_at)::INTEGER AS loan_month,
    monthname(loaned_at) AS month_name,
    quarter(loaned_at)::INTEGER AS loan_quarter,
    year(loaned_at)::INTEGER AS loan_year
FROM (SELECT DISTINCT loaned_at FROM logged_events WHERE loaned_at IS NOT NULL)

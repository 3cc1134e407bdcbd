-- The loan facts by every subset of genre, age band, region and year.
-- uses: fact_loan, dim_book
SELECT
    grouping(genre, age_band, region, loan_year)::INTEGER AS summed_over,
    genre, age_band, region, loan_year,
    count(*) AS loan_count,
    avg(duration_days) AS mean_duration_days
FROM (
    SELECT *, (floor(age / 10) * 10)::INTEGER AS age_band, postcode[1] AS region, year(loaned_at)::INTEGER AS loan_year
    FROM fact_loan
    LEFT JOIN dim_book USING (copy_id)
)
GROUP BY CUBE (genre, age_band, region, loan_year)
HAVING count(*) > 0

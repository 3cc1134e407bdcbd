-- The loan facts by one, two and five leading characters of the postcode.
-- uses: fact_loan
SELECT
    digits,
    left(postcode, digits) AS prefix,
    count(*) AS loan_count,
    count(*) FILTER (duration_days IS NULL) AS open_count,
    avg(duration_days) AS mean_duration_days
FROM (SELECT *, unnest([1, 2, 5]) AS digits FROM fact_loan)
GROUP BY ALL

-- Each genre's copies with a loan running at the midnight that ends each day.
-- uses: loan_ledger, dim_book
WITH snapshots AS (
    SELECT
        genre,
        count(*) AS copy_count,
        unnest(generate_series(TIMESTAMP '2022-10-02', TIMESTAMP '2024-10-01', INTERVAL 1 DAY)) AS taken_at
    FROM dim_book
    GROUP BY genre
)
SELECT
    taken_at::DATE - 1 AS snapshot_date,
    snapshots.genre,
    copy_count,
    count(DISTINCT copy_id) AS on_loan_count,
    1 - on_loan_count / copy_count AS availability
FROM snapshots
LEFT JOIN (SELECT * FROM loan_ledger JOIN dim_book USING (copy_id)) AS loan
    ON loan.genre IS NOT DISTINCT FROM snapshots.genre
    AND loaned_at < taken_at
    AND coalesce(returned_at, 'infinity') >= taken_at
GROUP BY taken_at, snapshots.genre, copy_count

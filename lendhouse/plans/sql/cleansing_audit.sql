-- Every text of the customer file before and after cleansing, counted by what happened to it.
-- uses: file_customers
WITH names AS (
    SELECT column_name FROM (DESCRIBE existing_customers) WHERE column_name NOT IN ('row_no', 'customer_id')
), typed_in AS (
    SELECT *, coalesce(trim(raw, ' '), '') IN ('', 'None', 'nan', 'NaN') AS is_missing
    FROM existing_customers UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_no, customer_id))))
), cleaned AS (
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM file_customers)
    UNPIVOT (clean FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT
    column_name,
    count(*) FILTER (clean = raw) AS unchanged_count,
    count(*) FILTER (clean <> raw AND NOT is_missing) AS rewritten_count,
    count(*) FILTER (is_missing) AS missing_count,
    count(row_no) - unchanged_count - rewritten_count - missing_count AS unreadable_count
FROM names
LEFT JOIN typed_in USING (column_name)
LEFT JOIN cleaned USING (row_no, column_name)
GROUP BY column_name

-- The stock after the delivery, with what the delivery did to each copy.
-- uses: first_copy_rows, delivered_stock
WITH stored AS (
    SELECT copy_id, book_id, copy_label, copy_location, copy_condition FROM first_copy_rows
), delivered AS (
    SELECT copy_id, book_id, copy_label, copy_location, copy_condition
    FROM delivered_stock
    WHERE copy_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY copy_id)
), changed AS (
    FROM delivered EXCEPT FROM stored
)
SELECT *, if(copy_id IN (SELECT copy_id FROM stored), 'updated', 'inserted') AS change_kind FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored WHERE copy_id NOT IN (SELECT copy_id FROM changed)

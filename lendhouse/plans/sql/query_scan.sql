-- Every event paired with every event of its customer and copy.
-- uses: logged_events
SELECT customer_id, copy_id, loaned_at, returned_at, count(*) AS row_count
FROM logged_events
JOIN (SELECT customer_id, copy_id FROM logged_events) USING (customer_id, copy_id)
GROUP BY ALL

-- The records of the delivered stock file.
-- uses: delivered_stock
SELECT * EXCLUDE (line_id) FROM delivered_stock

-- The pairs of author and origin, numbered as they first appear.
SELECT row_number() OVER (ORDER BY min(row_no)) - 1 AS author_id, author, origin FROM inventory GROUP BY author, origin

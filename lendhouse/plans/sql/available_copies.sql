-- The copies without an open loan.
-- uses: copy_status
SELECT copy_id, book_id, copy_location FROM first_copy_rows JOIN copy_status USING (copy_id) WHERE status = 'available'

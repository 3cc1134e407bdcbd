-- The logged loans of the book dimension's copies.
-- uses: logged_moves, dim_book
SELECT * FROM logged_moves JOIN dim_book USING (copy_id) WHERE action_type = 'Leihe'

-- Every row of the stock file as a copy.
SELECT copy_id, book_id, copy_label, copy_location, copy_condition FROM inventory

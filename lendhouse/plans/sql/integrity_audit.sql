-- The null and the dangling values of each foreign key.
-- uses: loan_customers
WITH foreign_keys (key_no, table_name, column_name) AS (
    VALUES
        (1, 'loan_transactions', 'customer_id'),
        (2, 'loan_transactions', 'copy_id'),
        (3, 'book_ratings', 'customer_id'),
        (4, 'book_ratings', 'book_id'),
        (5, 'memberships', 'customer_id'),
        (6, 'memberships', 'tier_id'),
        (7, 'fee_receipts', 'customer_id'),
        (8, 'loan_receipts', 'loan_seq'),
        (9, 'shipments', 'loan_seq')
), uses (key_no, id, is_known) AS (
    SELECT 1, customer_id, customer_id IN (SELECT customer_id FROM existing_customers) FROM loan_transactions
    UNION ALL SELECT 2, copy_id, copy_id IN (SELECT copy_id FROM inventory) FROM loan_transactions
    UNION ALL SELECT 3, customer_id, customer_id IN (SELECT customer_id FROM existing_customers) FROM book_ratings
    UNION ALL SELECT 4, book_id, book_id IN (SELECT book_id FROM inventory) FROM book_ratings
    UNION ALL SELECT 5, customer_id, customer_id IN (SELECT customer_id FROM existing_customers) FROM memberships
    UNION ALL SELECT 6, tier_id, tier_id IN (SELECT tier_id FROM tier_prices) FROM memberships
    UNION ALL SELECT 7, customer_id, customer_id IN (SELECT customer_id FROM existing_customers) FROM fee_receipts
    UNION ALL SELECT 8, loan_seq, loan_seq IN (SELECT loan_seq FROM loan_customers) FROM loan_receipts
    UNION ALL SELECT 9, loan_seq, loan_seq IN (SELECT loan_seq FROM loan_customers) FROM shipments
)
SELECT
    table_name,
    column_name,
    count(uses.key_no) AS row_count,
    count(uses.key_no) - count(id) AS null_count,
    count(id) FILTER (is_known IS NOT TRUE) AS dangling_count,
    count(DISTINCT id) FILTER (is_known IS NOT TRUE) AS dangling_value_count
FROM foreign_keys
LEFT JOIN uses ON uses.key_no = foreign_keys.key_no
GROUP BY ALL

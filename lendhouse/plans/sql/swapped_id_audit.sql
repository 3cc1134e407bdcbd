-- How many messages fit the master data under each order of the two ids.
-- uses: clean_transactions, core_customers
SELECT
    'producer' AS id_layout,
    count(*) AS message_count,
    count(*) FILTER (sent.customer_id IN (SELECT customer_id FROM core_customers)) AS known_customer_count,
    count(*) FILTER (sent.copy_id IN (SELECT copy_id FROM inventory)) AS known_copy_count,
    count(*) FILTER (
        EXISTS (FROM inventory WHERE inventory.copy_id = sent.copy_id AND inventory.copy_label = sent.copy_label)
    ) AS label_match_count
FROM clean_transactions AS sent
UNION ALL
SELECT
    'consumer' AS id_layout,
    count(*) AS message_count,
    count(*) FILTER (sent.copy_id IN (SELECT customer_id FROM core_customers)) AS known_customer_count,
    count(*) FILTER (sent.customer_id IN (SELECT copy_id FROM inventory)) AS known_copy_count,
    count(*) FILTER (
        EXISTS (FROM inventory WHERE inventory.copy_id = sent.customer_id AND inventory.copy_label = sent.copy_label)
    ) AS label_match_count
FROM clean_transactions AS sent

-- The ages of the customer file, numbered in their order.
-- uses: file_customers
SELECT row_number() OVER (ORDER BY age) AS age_id, age FROM file_customers WHERE age IS NOT NULL GROUP BY age

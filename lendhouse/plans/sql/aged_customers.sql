-- The customer records with their completed years on 2024-10-01.
-- uses: core_customers
SELECT *, date_sub('year', birth_date, DATE '2024-10-01')::INTEGER AS age FROM core_customers

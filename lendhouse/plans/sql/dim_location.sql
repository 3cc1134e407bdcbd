-- The postcodes of the customer file, numbered in their order.
-- uses: file_customers
SELECT row_number() OVER (ORDER BY postcode NULLS FIRST) AS location_id, postcode FROM file_customers GROUP BY postcode

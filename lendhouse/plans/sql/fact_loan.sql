-- One fact per pair with a loan and customer record with an age and a postcode.
-- uses: loan_durations, dim_age, dim_location, dim_date
SELECT copy_id, age_id, location_id, date_id, duration_days, age, postcode, loaned_at
FROM loan_durations
JOIN file_customers USING (customer_id)
JOIN dim_age USING (age)
JOIN dim_location USING (postcode)
JOIN dim_date USING (loaned_at)

-- The parcels by month of dispatch and the borrower's region.
-- uses: loan_customers, latest_customers
SELECT
    date_trunc('month', shipped_on)::DATE AS month_start,
    postcode[1] AS region,
    count(*) AS shipment_count,
    count(*) FILTER (delivered_on IS NULL) AS undelivered_count,
    coalesce(sum(shipping_cost), 0)::DECIMAL(18, 2) AS total_cost,
    avg(delivered_on - shipped_on) FILTER (delivered_on >= shipped_on) AS mean_transit_days
FROM (SELECT DISTINCT ON (shipment_id) * FROM shipments)
LEFT JOIN loan_customers USING (loan_seq)
LEFT JOIN latest_customers USING (customer_id)
GROUP BY ALL

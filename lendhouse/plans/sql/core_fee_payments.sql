-- One blank payment per registration.
-- uses: core_customers
SELECT NULL::BIGINT AS payment_id, customer_id, NULL::DATE AS paid_on, NULL::DECIMAL(10, 2) AS amount
FROM core_customers
WHERE source_kind = 'stream'

-- Every payment once, with what is known of the payer.
-- uses: loan_customers, latest_customers
SELECT source_kind, payment_id, payment_kind, customer_id, paid_on, amount, age, postcode
FROM (
    SELECT 'fee' AS source_kind, 'Beitrag' AS payment_kind, * FROM fee_receipts
    UNION BY NAME
    SELECT 'loan' AS source_kind, * FROM loan_receipts LEFT JOIN loan_customers USING (loan_seq)
)
LEFT JOIN latest_customers USING (customer_id)

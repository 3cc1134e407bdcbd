-- Each remote loan, and each loan_seq with a parcel or postage, with what was shipped and paid.
WITH loans AS (
    SELECT seq, customer_id, interlibrary FROM loan_transactions WHERE action_type = 'Leihe'
), parcels AS (
    SELECT loan_seq, count(*) AS parcel_count, sum(shipping_cost) AS cost
    FROM (SELECT DISTINCT * FROM shipments)
    GROUP BY loan_seq
), postage AS (
    SELECT loan_seq, sum(amount) AS paid
    FROM (SELECT DISTINCT * FROM loan_receipts WHERE payment_kind = 'Versand')
    GROUP BY loan_seq
), cases (loan_seq) AS (
    SELECT seq FROM loans WHERE interlibrary UNION SELECT loan_seq FROM parcels UNION SELECT loan_seq FROM postage
)
SELECT
    cases.loan_seq,
    customer_id,
    coalesce(parcels.parcel_count, 0) AS parcel_count,
    coalesce(cost, 0)::DECIMAL(18, 2) AS shipping_cost,
    coalesce(paid, 0)::DECIMAL(18, 2) AS postage_paid,
    CASE
        WHEN seq IS NULL THEN 'unknown_loan'
        WHEN interlibrary IS NOT TRUE THEN 'not_remote'
        WHEN parcels.parcel_count IS NULL THEN 'not_shipped'
        WHEN coalesce(paid, 0) < coalesce(cost, 0) THEN 'uncovered'
        ELSE 'covered'
    END AS finding
FROM cases
LEFT JOIN loans ON seq = cases.loan_seq
LEFT JOIN parcels ON parcels.loan_seq IS NOT DISTINCT FROM cases.loan_seq
LEFT JOIN postage ON postage.loan_seq IS NOT DISTINCT FROM cases.loan_seq

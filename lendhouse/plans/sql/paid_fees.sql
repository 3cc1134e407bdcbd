-- What each customer has paid in fees, every payment once.
SELECT customer_id, sum(amount) AS paid FROM (SELECT DISTINCT ON (payment_id) * FROM fee_receipts) GROUP BY ALL

-- Each payment once in the fact's columns, created at the load time.
SELECT DISTINCT payment_id, customer_id, merchant_id, payment_method_id, authorized_at, captured_at,
       currency, amount_authorized AS amount_auth, amount_captured, fees_amount, status,
       failure_reason, is_refund, refund_of_payment_id,
       TIMESTAMP '2025-03-31 00:00:00' AS created_at
FROM payments

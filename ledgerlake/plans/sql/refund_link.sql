-- Each refund (each payment once) with the payment it refunds, when that exists.
WITH p AS (
    SELECT DISTINCT payment_id, is_refund, refund_of_payment_id, status, amount_captured, currency
    FROM payments
)
SELECT r.payment_id,
       r.refund_of_payment_id,
       o.payment_id IS NOT NULL AS original_found,
       o.status AS original_status,
       o.amount_captured AS original_amount_captured,
       o.currency AS original_currency
FROM p r
LEFT JOIN p o ON r.refund_of_payment_id = o.payment_id
WHERE r.is_refund

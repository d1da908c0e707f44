-- The fact after upserting each payment's latest inserted or updated state.
WITH f AS (SELECT DISTINCT * FROM payments),
b AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM payment_changes WHERE op <> 'DELETE'
    ) WHERE rn = 1
)
SELECT coalesce(f.payment_id, b.payment_id) AS payment_id,
       CASE WHEN b.payment_id IS NOT NULL THEN b.customer_id ELSE f.customer_id END AS customer_id,
       CASE WHEN b.payment_id IS NOT NULL THEN b.merchant_id ELSE f.merchant_id END AS merchant_id,
       f.payment_method_id,
       f.authorized_at,
       CASE WHEN b.payment_id IS NOT NULL THEN b.captured_at ELSE f.captured_at END AS captured_at,
       CASE WHEN b.payment_id IS NOT NULL THEN b.currency ELSE f.currency END AS currency,
       CASE WHEN b.payment_id IS NOT NULL THEN b.amount_authorized ELSE f.amount_authorized END AS amount_authorized,
       CASE WHEN b.payment_id IS NOT NULL THEN b.amount_captured ELSE f.amount_captured END AS amount_captured,
       f.fees_amount,
       CASE WHEN b.payment_id IS NOT NULL THEN b.status ELSE f.status END AS status,
       f.failure_reason, f.is_refund, f.refund_of_payment_id
FROM f FULL OUTER JOIN b ON f.payment_id = b.payment_id

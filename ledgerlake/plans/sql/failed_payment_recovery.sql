-- Every failed payment beside the first captured one of the same customer and merchant within a day after it.
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT f.payment_id, f.customer_id, f.merchant_id, f.authorized_at, f.failure_reason, f.currency, f.amount_authorized,
       c.payment_id AS recovered_by_payment_id, c.authorized_at AS recovered_at
FROM p f LEFT JOIN p c
  ON c.status = 'CAPTURED' AND c.customer_id = f.customer_id AND c.merchant_id = f.merchant_id
 AND c.authorized_at > f.authorized_at AND c.authorized_at <= f.authorized_at + INTERVAL 24 HOUR
WHERE f.status = 'FAILED'
QUALIFY row_number() OVER (PARTITION BY f.payment_id ORDER BY c.authorized_at, c.payment_id) = 1

-- Each captured event once beside the payment it names.
WITH g AS ({gateway_fields}),
c AS (SELECT DISTINCT event_id, transaction_id, amount, currency FROM g WHERE status = 'CAPTURED'),
p AS (SELECT DISTINCT payment_id, status, amount_captured, currency FROM payments)
SELECT c.event_id, c.transaction_id, c.amount AS gateway_amount, c.currency AS gateway_currency,
       p.payment_id IS NOT NULL AS payment_found, p.status AS payment_status,
       p.amount_captured AS payment_amount_captured, p.currency AS payment_currency
FROM c LEFT JOIN p ON c.transaction_id = p.payment_id

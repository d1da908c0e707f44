-- Captured payments in gateway_routes without a captured callback from sending until an hour later.
WITH g AS ({gateway_fields})
SELECT DISTINCT p.payment_id, p.merchant_id, r.gateway_name, r.sent_at, p.captured_at, p.currency, p.amount_captured
FROM payments p JOIN gateway_routes r USING (payment_id)
WHERE p.status = 'CAPTURED' AND NOT EXISTS (
    SELECT 1 FROM g
    WHERE g.status = 'CAPTURED' AND g.transaction_id = p.payment_id
      AND (g.received_at IS NULL OR g.received_at BETWEEN r.sent_at AND r.sent_at + INTERVAL 1 HOUR))

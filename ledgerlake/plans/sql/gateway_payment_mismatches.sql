-- Captured callbacks whose payment is missing or disagrees on amount or currency.
WITH rec AS ({gateway_payment_reconciliation})
SELECT rec.*, 'payment not found' AS reason FROM rec WHERE NOT payment_found
UNION ALL
SELECT rec.*, 'amount differs' FROM rec
WHERE payment_found AND gateway_amount IS DISTINCT FROM payment_amount_captured
UNION ALL
SELECT rec.*, 'currency differs' FROM rec
WHERE payment_found AND gateway_currency IS DISTINCT FROM payment_currency

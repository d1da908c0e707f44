-- Payments as they stood at 2025-03-31 00:00:00, from the latest change per payment.
SELECT payment_id, merchant_id, customer_id, currency, amount_authorized, amount_captured, status,
       captured_at, changed_at AS last_changed_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM payment_changes
    WHERE changed_at <= TIMESTAMP '2025-03-31 00:00:00'
)
WHERE rn = 1 AND op <> 'DELETE'

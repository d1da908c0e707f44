-- Captured payments (each payment once) per authorization day, merchant and currency.
WITH p AS (
    SELECT DISTINCT payment_id, authorized_at, merchant_id, currency, amount_captured, fees_amount
    FROM payments
    WHERE status = 'CAPTURED'
)
SELECT CAST(authorized_at AS DATE) AS payment_date,
       merchant_id,
       currency,
       CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(amount_captured) AS DECIMAL(28, 2)) AS amount_captured,
       CAST(sum(fees_amount) AS DECIMAL(28, 2)) AS fees_amount
FROM p
GROUP BY 1, 2, 3

-- Captured payments (each payment once) per authorization day and merchant, all currencies.
WITH p AS (
    SELECT DISTINCT payment_id, authorized_at, merchant_id, amount_captured
    FROM payments
    WHERE status = 'CAPTURED'
)
SELECT CAST(authorized_at AS DATE) AS payment_date,
       merchant_id,
       CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(amount_captured) AS DECIMAL(28, 2)) AS amount_captured
FROM p
GROUP BY 1, 2

-- Payments (each once) per authorization day, merchant and status as written.
WITH p AS (
    SELECT DISTINCT payment_id, authorized_at, merchant_id, status, amount_authorized
    FROM payments
)
SELECT CAST(authorized_at AS DATE) AS payment_date,
       merchant_id,
       status,
       CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(amount_authorized) AS DECIMAL(28, 2)) AS amount_authorized
FROM p
GROUP BY 1, 2, 3

-- Failed payments (each once) per authorization day, merchant and failure reason.
WITH p AS (
    SELECT DISTINCT payment_id, authorized_at, merchant_id, failure_reason, amount_authorized
    FROM payments
    WHERE status = 'FAILED'
)
SELECT CAST(authorized_at AS DATE) AS payment_date,
       merchant_id,
       failure_reason,
       CAST(count(*) AS BIGINT) AS failed_count,
       CAST(sum(amount_authorized) AS DECIMAL(28, 2)) AS amount_authorized
FROM p
GROUP BY 1, 2, 3

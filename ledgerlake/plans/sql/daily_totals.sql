-- Captured daily totals per merchant, each payment once (shared by the window reports).
SELECT CAST(authorized_at AS DATE) AS payment_date,
       merchant_id,
       CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(amount_captured) AS DECIMAL(28, 2)) AS amount_captured
FROM (
    SELECT DISTINCT payment_id, authorized_at, merchant_id, amount_captured
    FROM payments
    WHERE status = 'CAPTURED'
)
GROUP BY 1, 2

-- Revenue per authorization day over all payments, each once.
WITH p AS (SELECT DISTINCT payment_id, authorized_at, amount_captured FROM payments)
SELECT CAST(authorized_at AS DATE) AS payment_date,
       CAST(coalesce(sum(amount_captured), 0) AS DECIMAL(28, 2)) AS revenue
FROM p
WHERE authorized_at IS NOT NULL
GROUP BY 1
ORDER BY 1

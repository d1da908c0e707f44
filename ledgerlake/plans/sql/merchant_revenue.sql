-- Revenue per merchant id over all payments, each once.
WITH p AS (SELECT DISTINCT payment_id, merchant_id, amount_captured FROM payments)
SELECT merchant_id,
       CAST(coalesce(sum(amount_captured), 0) AS DECIMAL(28, 2)) AS revenue
FROM p
WHERE merchant_id IS NOT NULL
GROUP BY 1
ORDER BY 1

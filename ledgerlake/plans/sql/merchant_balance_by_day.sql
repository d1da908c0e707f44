-- Captured money less fees and refunds per settlement day, merchant and currency, and its running sum.
WITH moves AS (
    SELECT DISTINCT payment_id, CAST(captured_at AS DATE) AS settlement_date, merchant_id, currency,
           CASE WHEN status = 'CAPTURED' THEN COALESCE(amount_captured, 0) ELSE 0 END AS captured,
           CASE WHEN status = 'CAPTURED' THEN COALESCE(fees_amount, 0) ELSE 0 END AS fees,
           CASE WHEN status = 'REFUNDED' THEN COALESCE(amount_captured, 0) ELSE 0 END AS refunded
    FROM payments
    WHERE status IN ('CAPTURED', 'REFUNDED')
)
SELECT settlement_date, merchant_id, currency,
       CAST(SUM(captured) AS DECIMAL(28,2)) AS captured_amount,
       CAST(SUM(fees) AS DECIMAL(28,2)) AS fees_amount,
       CAST(SUM(refunded) AS DECIMAL(28,2)) AS refunded_amount,
       CAST(SUM(captured - fees - refunded) AS DECIMAL(28,2)) AS net_amount,
       CAST(SUM(SUM(captured - fees - refunded)) OVER (
           PARTITION BY merchant_id, currency ORDER BY settlement_date NULLS FIRST
       ) AS DECIMAL(28,2)) AS balance
FROM moves
GROUP BY settlement_date, merchant_id, currency

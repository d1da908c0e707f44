-- Captures and refunds as intervals on one line per merchant and currency; overlaps are the funding.
WITH queued AS (
    SELECT *,
           sum(amount_captured) OVER (
               PARTITION BY merchant_id, currency, status
               ORDER BY captured_at NULLS FIRST, payment_id
               ROWS UNBOUNDED PRECEDING) AS until_amount
    FROM (
        SELECT DISTINCT payment_id, merchant_id, currency, status, captured_at, amount_captured
        FROM payments
        WHERE status IN ('CAPTURED', 'REFUNDED') AND amount_captured > 0
    )
),
captures AS (SELECT * FROM queued WHERE status = 'CAPTURED'),
refunds AS (SELECT * FROM queued WHERE status = 'REFUNDED'),
funded AS (
    SELECT r.merchant_id, r.currency, r.payment_id AS refund_payment_id, c.payment_id AS capture_payment_id,
           least(r.until_amount, c.until_amount)
             - greatest(r.until_amount - r.amount_captured, c.until_amount - c.amount_captured) AS amount
    FROM refunds r
    JOIN captures c ON r.merchant_id IS NOT DISTINCT FROM c.merchant_id
        AND r.currency IS NOT DISTINCT FROM c.currency
        AND c.until_amount - c.amount_captured < r.until_amount
        AND r.until_amount - r.amount_captured < c.until_amount
),
uncovered AS (
    SELECT r.merchant_id, r.currency, r.payment_id, NULL,
           r.amount_captured - coalesce(sum(f.amount), 0) AS amount
    FROM refunds r
    LEFT JOIN funded f ON f.refund_payment_id = r.payment_id
    GROUP BY r.merchant_id, r.currency, r.payment_id, r.amount_captured
)
SELECT merchant_id, currency, refund_payment_id, capture_payment_id, CAST(amount AS DECIMAL(18, 2)) AS amount
FROM (SELECT * FROM funded UNION ALL SELECT * FROM uncovered WHERE amount > 0)

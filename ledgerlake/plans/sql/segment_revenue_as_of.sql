-- Captured payments per day and the customer segment in effect at authorization.
WITH h AS ({customer_history_replay}),
p AS (
    SELECT DISTINCT payment_id, customer_id, authorized_at, amount_captured
    FROM payments WHERE status = 'CAPTURED'
)
SELECT CAST(p.authorized_at AS DATE) AS payment_date, h.segment,
       CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(p.amount_captured) AS DECIMAL(28, 2)) AS amount_captured
FROM p
LEFT JOIN h
  ON p.customer_id = h.customer_id
 AND h.valid_from <= p.authorized_at
 AND (h.valid_to IS NULL OR p.authorized_at < h.valid_to)
GROUP BY 1, 2

-- Payments that disagree with the last state their change log gives.
WITH logged AS (
    SELECT *
    FROM payment_changes
    WHERE payment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY changed_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1
),
compared AS (
    SELECT l.payment_id, l.changed_at, l.op IS NOT DISTINCT FROM 'DELETE' AS deleted, p.payment_id IS NOT NULL AS held,
           list_filter([
               CASE WHEN l.merchant_id IS DISTINCT FROM p.merchant_id THEN 'merchant_id' END,
               CASE WHEN l.customer_id IS DISTINCT FROM p.customer_id THEN 'customer_id' END,
               CASE WHEN l.currency IS DISTINCT FROM p.currency THEN 'currency' END,
               CASE WHEN l.amount_authorized IS DISTINCT FROM p.amount_authorized THEN 'amount_authorized' END,
               CASE WHEN l.amount_captured IS DISTINCT FROM p.amount_captured THEN 'amount_captured' END,
               CASE WHEN l.status IS DISTINCT FROM p.status THEN 'status' END,
               CASE WHEN l.captured_at IS DISTINCT FROM p.captured_at THEN 'captured_at' END
           ], lambda c: c IS NOT NULL) AS differing
    FROM logged AS l LEFT JOIN (SELECT DISTINCT * FROM payments) AS p USING (payment_id)
)
SELECT payment_id,
       CASE WHEN deleted THEN 'NOT_DELETED' WHEN NOT held THEN 'MISSING' ELSE 'DIFFERENT' END AS problem,
       CASE WHEN deleted OR NOT held THEN [] ELSE differing END AS different_columns,
       changed_at AS last_changed_at
FROM compared
WHERE CASE WHEN deleted THEN held ELSE NOT held OR len(differing) > 0 END

-- Each refund with the first payment of its chain, walked step by step.
WITH RECURSIVE p AS (
    SELECT DISTINCT payment_id, is_refund, refund_of_payment_id, amount_captured, currency
    FROM payments
),
walk AS (
    SELECT payment_id AS refund_id, refund_of_payment_id AS next_id, [payment_id] AS met
    FROM p
    WHERE is_refund
    UNION ALL
    SELECT w.refund_id, p.refund_of_payment_id, list_append(w.met, p.payment_id)
    FROM walk w
    JOIN p ON p.payment_id = w.next_id
    WHERE NOT list_contains(w.met, w.next_id)
),
ended AS (
    SELECT refund_id, met, next_id
    FROM walk
    QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY len(met) DESC) = 1
),
judged AS (
    SELECT e.refund_id, len(e.met) - 1 AS steps, last.*,
           CASE WHEN list_contains(e.met, e.next_id) THEN 'CYCLE'
                WHEN e.next_id IS NULL AND last.is_refund IS NOT TRUE THEN 'FOUND'
                ELSE 'BROKEN' END AS outcome
    FROM ended e
    JOIN p last ON last.payment_id = e.met[len(e.met)]
)
SELECT refund_id AS payment_id,
       outcome,
       CASE WHEN outcome = 'FOUND' THEN payment_id END AS root_payment_id,
       CASE WHEN outcome = 'FOUND' THEN CAST(steps AS INTEGER) END AS steps,
       CASE WHEN outcome = 'FOUND' THEN amount_captured END AS root_amount_captured,
       CASE WHEN outcome = 'FOUND' THEN currency END AS root_currency
FROM judged

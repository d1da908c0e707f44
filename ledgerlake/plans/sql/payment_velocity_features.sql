-- For each payment, counts over the customer's strictly earlier payments, joined one by one.
WITH p AS (
    SELECT DISTINCT payment_id, customer_id, merchant_id, authorized_at, status FROM payments
)
SELECT p.payment_id,
       count(h.payment_id) FILTER (h.authorized_at >= p.authorized_at - INTERVAL 1 HOUR) AS payments_1h,
       count(h.payment_id) FILTER (h.authorized_at >= p.authorized_at - INTERVAL 24 HOUR) AS payments_24h,
       count(h.payment_id) FILTER (h.authorized_at >= p.authorized_at - INTERVAL 24 HOUR AND h.status = 'FAILED') AS failed_24h,
       count(DISTINCT h.merchant_id) FILTER (h.authorized_at >= p.authorized_at - INTERVAL 24 HOUR) AS merchants_24h,
       max(h.authorized_at) AS previous_authorized_at,
       CASE WHEN p.customer_id IS NOT NULL AND p.authorized_at IS NOT NULL AND p.merchant_id IS NOT NULL
            THEN count(*) FILTER (h.merchant_id = p.merchant_id) = 0 END AS new_merchant
FROM p LEFT JOIN p AS h ON h.customer_id = p.customer_id AND h.authorized_at < p.authorized_at
GROUP BY p.payment_id, p.customer_id, p.merchant_id, p.authorized_at

-- Each payment once with the customer version in effect at authorization.
WITH h AS ({customer_history_replay}),
p AS (SELECT DISTINCT payment_id, customer_id, authorized_at FROM payments)
SELECT p.payment_id, p.customer_id, p.authorized_at, h.valid_from, h.segment, h.country_code
FROM p
LEFT JOIN h
  ON p.customer_id = h.customer_id
 AND h.valid_from <= p.authorized_at
 AND (h.valid_to IS NULL OR p.authorized_at < h.valid_to)

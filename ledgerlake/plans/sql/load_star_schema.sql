-- The loaded fact: payments passing the rules, keys ranked by natural id among passing rows.
WITH p AS (
    SELECT DISTINCT * FROM payments
    WHERE payment_id IS NOT NULL AND (currency IS NULL OR length(currency) <= 3)
),
c AS (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key
    FROM customers
    WHERE customer_id IS NOT NULL AND (country_code IS NULL OR length(country_code) <= 2)
),
m AS (
    SELECT merchant_id, row_number() OVER (ORDER BY merchant_id) AS merchant_key
    FROM merchants
    WHERE merchant_id IS NOT NULL AND (country_code IS NULL OR length(country_code) <= 2)
),
pm AS (
    SELECT payment_method_id, row_number() OVER (ORDER BY payment_method_id) AS payment_method_key
    FROM payment_methods WHERE payment_method_id IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY p.payment_id) AS BIGINT) AS payment_key,
       p.payment_id,
       CAST(c.customer_key AS BIGINT) AS customer_key,
       CAST(m.merchant_key AS BIGINT) AS merchant_key,
       CAST(pm.payment_method_key AS BIGINT) AS payment_method_key,
       CAST(strftime(p.authorized_at, '%Y%m%d') AS INTEGER) AS date_key,
       p.authorized_at, p.captured_at, p.currency,
       p.amount_authorized AS amount_auth, p.amount_captured, p.fees_amount, p.status,
       p.failure_reason, p.is_refund, p.refund_of_payment_id,
       TIMESTAMP '2025-03-31 00:00:00' AS created_at
FROM p
LEFT JOIN c ON p.customer_id = c.customer_id
LEFT JOIN m ON p.merchant_id = m.merchant_id
LEFT JOIN pm ON p.payment_method_id = pm.payment_method_id

-- Ids used by payments (each once) that have no row in their own table.
WITH p AS (SELECT DISTINCT payment_id, customer_id, merchant_id, payment_method_id FROM payments)
SELECT 'customer_id' AS key_column, customer_id AS key_value, CAST(count(*) AS BIGINT) AS payment_count
FROM p WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'merchant_id', merchant_id, CAST(count(*) AS BIGINT)
FROM p WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'payment_method_id', payment_method_id, CAST(count(*) AS BIGINT)
FROM p WHERE payment_method_id IS NOT NULL
  AND payment_method_id NOT IN (SELECT payment_method_id FROM payment_methods WHERE payment_method_id IS NOT NULL)
GROUP BY 2

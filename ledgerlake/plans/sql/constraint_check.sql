-- Every NOT NULL or length rule a source row breaks, once per (table, id, reason).
SELECT DISTINCT * FROM (
    SELECT 'payments' AS source_table, payment_id AS row_id, 'payment_id is NULL' AS reason
    FROM payments WHERE payment_id IS NULL
    UNION ALL
    SELECT 'payments', payment_id, 'currency too long' FROM payments WHERE length(currency) > 3
    UNION ALL
    SELECT 'customers', customer_id, 'customer_id is NULL' FROM customers WHERE customer_id IS NULL
    UNION ALL
    SELECT 'customers', customer_id, 'country_code too long' FROM customers WHERE length(country_code) > 2
    UNION ALL
    SELECT 'merchants', merchant_id, 'merchant_id is NULL' FROM merchants WHERE merchant_id IS NULL
    UNION ALL
    SELECT 'merchants', merchant_id, 'country_code too long' FROM merchants WHERE length(country_code) > 2
)

-- Row count of every copied table (equal to its source).
SELECT 'payments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM payments
UNION ALL SELECT 'customers', CAST(count(*) AS BIGINT) FROM customers
UNION ALL SELECT 'customer_snapshots', CAST(count(*) AS BIGINT) FROM customer_snapshots
UNION ALL SELECT 'merchants', CAST(count(*) AS BIGINT) FROM merchants
UNION ALL SELECT 'payment_methods', CAST(count(*) AS BIGINT) FROM payment_methods
UNION ALL SELECT 'gateway_events', CAST(count(*) AS BIGINT) FROM gateway_events
UNION ALL SELECT 'payment_stream', CAST(count(*) AS BIGINT) FROM payment_stream
UNION ALL SELECT 'payment_changes', CAST(count(*) AS BIGINT) FROM payment_changes

-- Customer emails as the read-only role sees them.
SELECT customer_id, regexp_replace(email, '(?s)^(.).+(@.+)$', '\1***\2') AS email FROM customers

-- Customer emails and phones as the read-only role sees them.
SELECT customer_id,
       regexp_replace(email, '(?s)^(.).+(@.+)$', '\1***\2') AS email,
       '***' || right(phone, 4) AS phone
FROM customers

-- The read-only role's customer export: US rows, emails masked.
SELECT customer_id, full_name,
       regexp_replace(email, '(?s)^(.).+(@.+)$', '\1***\2') AS email,
       phone, country_code, segment
FROM customers WHERE country_code = 'US'

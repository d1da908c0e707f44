-- Customer rows the read-only role sees.
SELECT * FROM customers WHERE country_code = 'US'

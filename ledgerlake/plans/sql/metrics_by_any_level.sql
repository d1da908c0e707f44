-- Every subset of four attributes, each payment once.
SELECT concat_ws(',', CASE WHEN grouping(category) = 0 THEN 'category' END,
                      CASE WHEN grouping(country_code) = 0 THEN 'country_code' END,
                      CASE WHEN grouping(method_name) = 0 THEN 'method_name' END,
                      CASE WHEN grouping(currency) = 0 THEN 'currency' END) AS level,
       category, country_code, method_name, currency,
       count(*) AS txn_count,
       count(*) FILTER (status = 'CAPTURED') AS captured_count,
       CAST(sum(amount_captured) FILTER (status = 'CAPTURED') AS DECIMAL(28, 2)) AS amount_captured,
       count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT payment_id, customer_id, merchant_id, payment_method_id, currency, status, amount_captured FROM payments)
LEFT JOIN (SELECT merchant_id, category FROM merchants) USING (merchant_id)
LEFT JOIN (SELECT customer_id, country_code FROM customers) USING (customer_id)
LEFT JOIN payment_methods USING (payment_method_id)
GROUP BY CUBE (category, country_code, method_name, currency)

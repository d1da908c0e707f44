-- Every captured merchant-day of a known merchant with its name, category and country.
WITH daily AS ({daily_totals})
SELECT d.payment_date, d.merchant_id, m.merchant_name, m.category, m.country_code,
       d.txn_count, d.amount_captured
FROM daily d
JOIN merchants m ON d.merchant_id = m.merchant_id

-- The 100 latest merchant-days with a known merchant, larger amounts first within a day.
WITH daily AS ({daily_totals})
SELECT d.payment_date, m.merchant_name, m.category, d.txn_count, d.amount_captured
FROM daily d
JOIN merchants m ON d.merchant_id = m.merchant_id
ORDER BY d.payment_date DESC NULLS LAST, d.amount_captured DESC NULLS LAST, d.merchant_id ASC NULLS LAST
LIMIT 100

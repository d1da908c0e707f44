-- Each merchant-day with the merchant's amount over the seven calendar days ending that day.
WITH daily AS ({daily_totals})
SELECT a.payment_date,
       a.merchant_id,
       a.amount_captured,
       CAST(sum(b.amount_captured) AS DECIMAL(38, 2)) AS rolling_7d_amount
FROM daily a
JOIN daily b
  ON a.merchant_id IS NOT DISTINCT FROM b.merchant_id
 AND ((a.payment_date IS NULL AND b.payment_date IS NULL)
      OR b.payment_date BETWEEN a.payment_date - 6 AND a.payment_date)
GROUP BY a.payment_date, a.merchant_id, a.amount_captured

-- Each merchant-day amount plus the merchant's six preceding active days (NULL date last).
WITH daily AS ({daily_totals})
SELECT payment_date,
       merchant_id,
       amount_captured,
       CAST(sum(amount_captured) OVER (
           PARTITION BY merchant_id ORDER BY payment_date ASC NULLS LAST
           ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS rolling_7d_amount
FROM daily

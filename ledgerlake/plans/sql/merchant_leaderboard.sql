-- The 200 latest merchant-days with seven-row rolling amount and rank within the day.
WITH daily AS ({daily_totals}),
scored AS (
    SELECT payment_date,
           merchant_id,
           amount_captured,
           CAST(sum(amount_captured) OVER (
               PARTITION BY merchant_id ORDER BY payment_date ASC NULLS LAST
               ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS rolling_7d_amount,
           CAST(rank() OVER (PARTITION BY payment_date ORDER BY amount_captured DESC NULLS LAST) AS INTEGER)
               AS merchant_rank_by_day
    FROM daily
)
SELECT * FROM scored
ORDER BY payment_date DESC NULLS LAST, merchant_rank_by_day ASC, merchant_id ASC NULLS LAST
LIMIT 200

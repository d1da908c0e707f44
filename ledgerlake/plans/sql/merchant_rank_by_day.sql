-- Rank of each merchant within its day by captured amount, highest first, NULL last.
WITH daily AS ({daily_totals})
SELECT payment_date,
       merchant_id,
       amount_captured,
       CAST(rank() OVER (PARTITION BY payment_date ORDER BY amount_captured DESC NULLS LAST) AS INTEGER)
           AS merchant_rank_by_day
FROM daily

-- Each payment once, with its authorization day as midnight and as a date.
WITH p AS (SELECT DISTINCT payment_id, authorized_at FROM payments)
SELECT payment_id,
       authorized_at,
       CAST(CAST(authorized_at AS DATE) AS TIMESTAMP) AS payment_day,
       CAST(authorized_at AS DATE) AS payment_date
FROM p

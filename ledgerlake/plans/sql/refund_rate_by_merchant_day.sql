-- Refunds per merchant and day of the refunded payment, beside that merchant-day's captures.
WITH cap AS (
    SELECT CAST(authorized_at AS DATE) AS payment_date, merchant_id,
           count(*) AS captured_count, sum(amount_captured) AS captured_amount
    FROM (SELECT DISTINCT payment_id, authorized_at, merchant_id, amount_captured
          FROM payments WHERE status = 'CAPTURED')
    GROUP BY 1, 2
),
ref AS (
    SELECT CAST(o.authorized_at AS DATE) AS payment_date, o.merchant_id,
           count(*) AS refund_count, sum(r.amount_captured) AS refunded_amount
    FROM (SELECT DISTINCT payment_id, refund_of_payment_id, amount_captured FROM payments WHERE is_refund) r
    JOIN (SELECT DISTINCT payment_id, authorized_at, merchant_id FROM payments) o
      ON r.refund_of_payment_id = o.payment_id
    GROUP BY 1, 2
)
SELECT coalesce(c.payment_date, r.payment_date) AS payment_date,
       coalesce(c.merchant_id, r.merchant_id) AS merchant_id,
       CAST(coalesce(c.captured_count, 0) AS BIGINT) AS captured_count,
       CAST(c.captured_amount AS DECIMAL(28, 2)) AS captured_amount,
       CAST(coalesce(r.refund_count, 0) AS BIGINT) AS refund_count,
       CAST(r.refunded_amount AS DECIMAL(28, 2)) AS refunded_amount,
       -- Exact half-up rounding to four places, in integer cents (amounts are not negative).
       CAST(CASE WHEN c.captured_amount <> 0 THEN
            CAST((2 * CAST(coalesce(r.refunded_amount, 0) * 100 AS HUGEINT) * 10000
                  + CAST(c.captured_amount * 100 AS HUGEINT))
                 // (2 * CAST(c.captured_amount * 100 AS HUGEINT)) AS DECIMAL(38, 0))
            * CAST(0.0001 AS DECIMAL(5, 4))
            END AS DECIMAL(38, 4)) AS refund_rate
FROM cap c
FULL OUTER JOIN ref r
  ON c.payment_date IS NOT DISTINCT FROM r.payment_date
 AND c.merchant_id IS NOT DISTINCT FROM r.merchant_id

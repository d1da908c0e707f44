-- Dashboard headline as rupee text, two decimals rounded half to even.
WITH p AS (SELECT DISTINCT payment_id, amount_captured FROM payments),
k AS (
    SELECT CAST(count(*) AS BIGINT) AS total_transactions,
           CAST(coalesce(sum(amount_captured), 0) AS DECIMAL(28, 2)) AS total_revenue,
           CAST(CASE WHEN count(amount_captured) > 0 THEN
                CAST((2 * CAST(sum(amount_captured) * 100 AS HUGEINT) * 10000 + count(amount_captured))
                     // (2 * count(amount_captured)) AS DECIMAL(38, 0)) * CAST(0.000001 AS DECIMAL(7, 6))
            END AS DECIMAL(22, 6)) AS avg_transaction
    FROM p
)
SELECT total_transactions,
       '₹ ' || format('{:,.2f}', CAST(round_even(total_revenue, 2) AS DOUBLE)) AS total_revenue_text,
       '₹ ' || format('{:,.2f}', CAST(round_even(avg_transaction, 2) AS DOUBLE)) AS avg_transaction_text
FROM k

-- Each merchant's days of March 2025 walked in order, keeping the sums of what strays from its level.
WITH RECURSIVE daily AS (
    SELECT m.merchant_id, d.day, coalesce(n, 0) AS x
    FROM (SELECT DISTINCT merchant_id FROM payments
          WHERE status = 'CAPTURED' AND merchant_id IS NOT NULL
            AND CAST(authorized_at AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-30') m
    CROSS JOIN (SELECT CAST(unnest(range(DATE '2025-03-01', DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE) AS day) d
    LEFT JOIN (SELECT merchant_id, CAST(authorized_at AS DATE) AS day, count(DISTINCT payment_id) AS n
               FROM payments WHERE status = 'CAPTURED' GROUP BY ALL) c
        ON c.merchant_id = m.merchant_id AND c.day = d.day
),
-- started: first day of the current level; the sums stay 0 through its first seven days.
walk AS (
    SELECT merchant_id, DATE '2025-02-28' AS day, DATE '2025-03-01' AS started,
           0.0::DOUBLE AS m, 0.0::DOUBLE AS s, 0.0::DOUBLE AS up, 0.0::DOUBLE AS down, false AS shifted
    FROM (SELECT DISTINCT merchant_id FROM daily)
    UNION ALL
    SELECT merchant_id, day, started, m, s, up, down, greatest(up, down) > 5 * s + 0.000001 AND day >= started + 7
    FROM (
        SELECT *,
               CASE WHEN day >= started + 7 THEN greatest(0, up_before + x - m - s / 2) ELSE 0 END AS up,
               CASE WHEN day >= started + 7 THEN greatest(0, down_before + m - x - s / 2) ELSE 0 END AS down
        FROM (
            SELECT *, greatest(1, sqrt(m)) AS s
            FROM (
                SELECT w.merchant_id, d.day, d.x,
                       CASE WHEN w.shifted THEN d.day ELSE w.started END AS started,
                       CASE WHEN w.shifted THEN 0 ELSE w.up END AS up_before,
                       CASE WHEN w.shifted THEN 0 ELSE w.down END AS down_before,
                       (CASE WHEN w.shifted THEN 0 ELSE w.m END)
                         + CASE WHEN w.shifted OR d.day < w.started + 7 THEN d.x / 7.0::DOUBLE ELSE 0 END AS m
                FROM walk w
                JOIN daily d ON d.merchant_id = w.merchant_id AND d.day = w.day + 1
            )
        )
    )
)
SELECT merchant_id, day AS shift_date, CASE WHEN up > down THEN 'UP' ELSE 'DOWN' END AS direction, m AS old_level
FROM walk
WHERE shifted

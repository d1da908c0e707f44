-- Captured events whose five-minute window ended an hour or more before the latest event time of earlier arrivals.
WITH e AS (
    SELECT merchant_id, received_at, time_bucket(INTERVAL 5 MINUTE, authorized_at) + INTERVAL 5 MINUTE AS window_end,
           max(authorized_at) OVER (
               ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM payment_stream WHERE status = 'CAPTURED' AND authorized_at IS NOT NULL
)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date, merchant_id, count(*) AS late_events,
       max(epoch_us(seen) - epoch_us(window_end)) / 1000000 AS max_lateness_seconds
FROM e WHERE window_end <= seen - INTERVAL 1 HOUR
GROUP BY 1, 2

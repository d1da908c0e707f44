-- Callbacks (each event once) per day of receipt and trimmed lower-case gateway name.
WITH g AS ({gateway_fields}),
e AS (SELECT DISTINCT event_id, received_at, gateway_name, payload, ok, status FROM g)
SELECT CAST(received_at AS DATE) AS received_date,
       lower(trim(gateway_name)) AS gateway,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS unparsable,
       CAST(count(*) FILTER (WHERE status = 'CAPTURED') AS BIGINT) AS captured
FROM e
GROUP BY 1, 2

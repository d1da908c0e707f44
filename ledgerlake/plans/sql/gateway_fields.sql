-- Gateway events with a parse flag and their payload fields (NULL when unparsable).
SELECT event_id, received_at, gateway_name, payload, ok,
       CASE WHEN ok THEN json_extract_string(payload, '$.transaction_id') END AS transaction_id,
       CASE WHEN ok THEN json_extract_string(payload, '$.card.bin') END AS card_bin,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(payload, '$.amount') AS DECIMAL(18, 2)) END AS amount,
       CASE WHEN ok THEN json_extract_string(payload, '$.currency') END AS currency,
       CASE WHEN ok THEN json_extract_string(payload, '$.status') END AS status
FROM (
    SELECT *,
           CASE WHEN json_valid(payload) THEN
               len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
               AND coalesce(len(json_keys(payload, '$.card')) = len(list_distinct(json_keys(payload, '$.card'))), true)
               AND coalesce(len(json_keys(payload, '$.risk')) = len(list_distinct(json_keys(payload, '$.risk'))), true)
           ELSE false END AS ok
    FROM gateway_events
)

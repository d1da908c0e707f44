-- Events whose payload does not parse (bad JSON or a repeated key), once each.
WITH g AS ({gateway_fields})
SELECT DISTINCT event_id, received_at, gateway_name, payload FROM g WHERE NOT ok

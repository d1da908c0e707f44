-- Payload fields of every delivered event.
WITH g AS ({gateway_fields})
SELECT event_id, received_at, transaction_id, card_bin, amount, currency, status FROM g

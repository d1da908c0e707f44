-- Payload fields of delivered events whose payload status is exactly CAPTURED.
WITH g AS ({gateway_fields})
SELECT event_id, received_at, transaction_id, card_bin, amount, currency FROM g WHERE status = 'CAPTURED'

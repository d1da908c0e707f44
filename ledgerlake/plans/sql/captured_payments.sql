-- Payment rows whose status is exactly CAPTURED, repeats kept.
SELECT * FROM payments WHERE status = 'CAPTURED'

-- Payment rows authorized at or after 2025-03-24 00:00:00, repeats kept.
SELECT * FROM payments WHERE authorized_at >= TIMESTAMP '2025-03-24 00:00:00'

-- Each payment once with its authorization day.
SELECT DISTINCT *, CAST(authorized_at AS DATE) AS payment_date FROM payments

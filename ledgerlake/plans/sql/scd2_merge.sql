-- Customer history after merging the 2025-03-15 02:00 snapshot into first versions.
WITH b AS (
    SELECT DISTINCT customer_id, full_name, email, phone, country_code, segment
    FROM customer_snapshots WHERE snapshot_at = TIMESTAMP '2025-03-15 02:00:00'
),
j AS (
    SELECT b.*,
           c.customer_id IS NOT NULL AS known,
           (c.full_name IS DISTINCT FROM b.full_name OR c.email IS DISTINCT FROM b.email
            OR c.phone IS DISTINCT FROM b.phone OR c.country_code IS DISTINCT FROM b.country_code
            OR c.segment IS DISTINCT FROM b.segment) AS changed
    FROM b LEFT JOIN customers c ON b.customer_id = c.customer_id
)
SELECT c.customer_id, c.full_name, c.email, c.phone, c.country_code, c.segment,
       TIMESTAMP '1970-01-01 00:00:00' AS valid_from,
       CASE WHEN j.changed THEN TIMESTAMP '2025-03-15 02:00:00' END AS valid_to,
       NOT coalesce(j.changed, false) AS is_current
FROM customers c LEFT JOIN j ON c.customer_id = j.customer_id
UNION ALL
SELECT customer_id, full_name, email, phone, country_code, segment,
       TIMESTAMP '2025-03-15 02:00:00', CAST(NULL AS TIMESTAMP), true
FROM j WHERE changed OR NOT known

-- Customer versions: a new one wherever a customer's state differs from its state just before.
WITH states AS (
    SELECT customer_id, full_name, email, phone, country_code, segment,
           TIMESTAMP '1970-01-01 00:00:00' AS state_at
    FROM customers
    UNION
    SELECT customer_id, full_name, email, phone, country_code, segment, snapshot_at
    FROM customer_snapshots
),
s AS (
    SELECT *,
           row_number() OVER w AS rn,
           lag(full_name) OVER w AS p_full_name, lag(email) OVER w AS p_email,
           lag(phone) OVER w AS p_phone, lag(country_code) OVER w AS p_country_code,
           lag(segment) OVER w AS p_segment
    FROM states
    WINDOW w AS (PARTITION BY customer_id ORDER BY state_at)
),
v AS (
    SELECT * FROM s
    WHERE rn = 1 OR full_name IS DISTINCT FROM p_full_name OR email IS DISTINCT FROM p_email
       OR phone IS DISTINCT FROM p_phone OR country_code IS DISTINCT FROM p_country_code
       OR segment IS DISTINCT FROM p_segment
)
SELECT customer_id, full_name, email, phone, country_code, segment,
       state_at AS valid_from,
       lead(state_at) OVER (PARTITION BY customer_id ORDER BY state_at) AS valid_to,
       lead(state_at) OVER (PARTITION BY customer_id ORDER BY state_at) IS NULL AS is_current
FROM v

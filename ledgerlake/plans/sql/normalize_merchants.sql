-- Merchants with country and category keys ranked by value among distinct non-NULL values.
WITH co AS (
    SELECT country_code, row_number() OVER (ORDER BY country_code) AS country_key
    FROM (SELECT DISTINCT country_code FROM merchants WHERE country_code IS NOT NULL)
),
ca AS (
    SELECT category, row_number() OVER (ORDER BY category) AS category_key
    FROM (SELECT DISTINCT category FROM merchants WHERE category IS NOT NULL)
)
SELECT m.merchant_id, m.merchant_name,
       CAST(co.country_key AS BIGINT) AS country_key,
       CAST(ca.category_key AS BIGINT) AS category_key,
       m.onboarded_at, m.is_active
FROM merchants m
LEFT JOIN co ON m.country_code = co.country_code
LEFT JOIN ca ON m.category = ca.category

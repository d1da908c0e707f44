-- One calendar row per day from the first to the last authorization date.
WITH r AS (
    SELECT min(CAST(authorized_at AS DATE)) AS lo, max(CAST(authorized_at AS DATE)) AS hi FROM payments
),
days AS (
    SELECT CAST(t.d AS DATE) AS d
    FROM r, generate_series(CAST(r.lo AS TIMESTAMP), CAST(r.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
       d AS date_actual,
       CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) AS INTEGER) AS day_of_week,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year
FROM days

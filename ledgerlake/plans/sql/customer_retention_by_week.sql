-- Distinct paying customers by the week of their first captured payment and weeks since then.
WITH paid AS (
    SELECT customer_id, CAST(date_trunc('week', authorized_at) AS DATE) AS week
    FROM payments WHERE status = 'CAPTURED' AND customer_id IS NOT NULL AND authorized_at IS NOT NULL
),
cohort AS (SELECT customer_id, min(week) AS cohort_week FROM paid GROUP BY 1),
size AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_later,
       count(DISTINCT customer_id) AS active_customers, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention
FROM paid JOIN cohort USING (customer_id) JOIN size USING (cohort_week)
GROUP BY 1, 2
